"""Helpers for building small test corpora. All words and languages are synthetic."""

import random
import re
import string

import pyarrow as pa

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po wa he".split(),
    "bb": "zür öst sch ein ung äck pfl ber gen ach".split(),
    "cc": "ción ñé qui bla dos vés jua llo crí gué".split(),
}

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Output and intermediate column names, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "score keep row own evidence host path docs label digest bytes key value others size is"
    " rejected predicted notices licenses token_ids count leaf n_tokens component_id set_id item_id"
    " containment rank number distances shard block node up depth position paths article n_chars"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(seed, count, lang="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(seed, count, lang="aa"):
    all_words = words(seed, count, lang)
    sentences = (" ".join(all_words[start : start + 9]) for start in range(0, count, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text with random tokens."""
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"x{rng.getrandbits(40)}"
    return " ".join(tokens)


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def add_conflicting_columns(df):
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def build_shingle_set(text, width):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def to_string_array(*texts):
    return pa.array(texts, pa.string())
