"""Public licence names and notice texts, used to train the scanner and confirm its detections."""

UNKNOWN = "unknown"

# Sentences that declare a licence. The placeholder is filled with the licence name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "This software is provided under the {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Common names and SPDX identifiers per family. Other licences' names train the "unknown" class.
LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache-2.0",
        "Apache 2.0 License",
    ),
    "BSD": ("BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"),
    "ISC": ("ISC License", "ISC"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0-only",
        "GPL-3.0-or-later",
        "GPL",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL",
        "LGPLv3",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPL",
        "AGPLv3",
    ),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution License",
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
        "CC BY-ND",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "public-domain": ("CC0 1.0 Universal Public Domain Dedication", "CC0", "Unlicense"),
    UNKNOWN: (
        "Eclipse Public License, Version 2.0",
        "European Union Public Licence",
        "Common Development and Distribution License",
        "GNU Free Documentation License",
        "Boost Software License, Version 1.0",
        "Artistic License 2.0",
        "Open Database License",
        "SIL Open Font License",
        "zlib License",
    ),
}

# Excerpts from the licence texts, and notices that do not name a licence.
LICENSE_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the"
            f" terms of the {LICENSE_NAMES[family][0]} as published by the Free Software Foundation",
        )
        for family in ("GPL", "LGPL", "AGPL")
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Synthetic sentences that share vocabulary with notices but do not declare a licence.
HARD_NEGATIVES = (
    "She studied at MIT and then taught at the MIT Media Lab.",
    "Er kommt mit dem Zug und bleibt mit uns.",
    "The Apache web server was restarted after the update to version 2.0.",
    "A driver's license is required to rent a car.",
    "The pharmacy is licensed by the state and open to the general public.",
    "The prisoner was released under the new rules.",
    "The report was distributed under the title of the first edition.",
    "All seats are reserved, and all human rights must be respected.",
    "The House of Commons praised the creative work of the school.",
    "Send it by mail and cc the office in NC by 4.0 hours from now.",
    "A gnu is an antelope; BSD and GNU tools differ in their options.",
    "Mozilla released version 3 of the browser to the public.",
    "This software is free of charge, and the source code is available.",
    "Register a domain for the public site under the terms of the contract.",
)


def templates() -> dict[str, list[str]]:
    """Return all known notice texts by licence family, with ``UNKNOWN`` last."""
    families = [
        family for family in LICENSE_NAMES | LICENSE_CLAUSES if family != UNKNOWN
    ]
    return {
        family: [
            template.format(name)
            for name in LICENSE_NAMES.get(family, ())
            for template in NOTICE_TEMPLATES
        ]
        + list(LICENSE_CLAUSES.get(family, ()))
        for family in [*families, UNKNOWN]
    }
