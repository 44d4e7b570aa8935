import os
import subprocess
import sys
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

import askmill
from askmill.llm.arrays import HashIndex, RaggedArray
from askmill.llm.batches import pieces
from askmill.llm.blocking import SimilarityConfig
from askmill.llm.fitting import Calibration, minimize, softmax
from askmill.llm.words import TokenizedTexts
from tests.llm.corpus import build_shingle_set, to_string_array


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0\0", max_size=20), max_size=5),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = [
        set(row)
        for row in SimilarityConfig(width).shingles(to_string_array(*texts)).distinct()
    ]
    unhashed = [build_shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_plain_tokenization_ignores_case_and_punctuation():
    raw, normalized = TokenizedTexts.plain(
        to_string_array("“Straße,” he - SAID!", "strasse he said")
    ).hashes
    assert raw.tolist() == normalized.tolist()


def test_ragged_array_handles_empty_rows_at_any_position():
    rows = RaggedArray(np.array([3, 1, 3, 3]), np.array([0, 0, 3, 3, 4, 4]))
    assert rows.sums().tolist() == [0, 7, 0, 3, 0]
    assert [row.tolist() for row in rows.distinct()] == [[], [1, 3], [], [3], []]
    assert [row.tolist() for row in rows.take(np.array([3, 0, 1]))] == [
        [3],
        [],
        [3, 1, 3],
    ]


def test_hash_index_returns_all_matching_keys():
    index = HashIndex(np.array([7, 2**63, 7], np.uint64))
    positions, keys = index.find(np.array([8, 7, 2**63], np.uint64))
    assert list(zip(positions, keys)) == [(1, 0), (1, 2), (2, 1)]


def test_batching_does_not_split_texts():
    texts = ["a" * 700_000, "", "b" * 3_000_000, "c"]
    batches = [batch.to_pylist() for batch in pieces(to_string_array(*texts))]
    assert len(batches) > 1 and sum(batches, []) == texts


def test_minimize_solves_least_squares():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 5)) * [1, 10, 100, 1, 0.1]
    target = rng.normal(size=30)

    def objective(weights):
        residual = matrix @ weights - target
        return residual @ residual / 2, residual @ matrix

    optimal_loss = objective(np.linalg.lstsq(matrix, target)[0])[0]
    assert objective(minimize(objective, np.zeros(5)))[0] < optimal_loss + 1e-3


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    sizes = np.full(len(logits), 1000)
    calibration = Calibration.fit(
        8 * logits + [3, 0, 0], sizes, labels, np.ones(len(logits))
    )
    calibrated = calibration.probabilities(8 * logits + [3, 0, 0], sizes)
    assert np.abs(calibrated - softmax(logits)).max() < 0.05


def test_workers_run_without_library_installed(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(askmill.__file__).parents[1])!r})
from askmill import build_session
from askmill.llm.toxicity import ToxicityScorer
spark = build_session("local[1]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
print(ToxicityScorer(None).score(spark.sql("SELECT 1 AS doc_id, 'a' AS text")).first().score)
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, env=env
    )
    assert stdout.split()[-1] == b"0.0"
