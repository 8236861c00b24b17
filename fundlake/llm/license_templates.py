"""Notice templates for common licenses, by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Category for licenses that appear in a tag but are not listed here.
UNKNOWN = "unknown"

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    UNKNOWN,
    "proprietary",
)


class Template(NamedTuple):
    """A license notice template. Square brackets mark required phrases, which must match in full with no gaps."""

    license: str
    category: str
    text: str


# Each license's category, followed by the aliases used in one-line notices.
_LICENSE_NAMES = {
    "CC0-1.0": ("public-domain", "[CC0] 1.0", "[Creative Commons Zero]"),
    "Unlicense": ("public-domain", "the [Unlicense]"),
    "MIT": (
        "permissive",
        "the [MIT License]",
        "the terms of the [MIT License]",
        "the [MIT Licence]",
    ),
    "MIT-0": ("permissive", "the [MIT-0 License]", "the [MIT No Attribution] License"),
    "0BSD": ("permissive",),
    "ISC": ("permissive", "the [ISC License]"),
    "Zlib": ("permissive", "the [zlib License]"),
    "BSD-2-Clause": ("permissive", "the [BSD 2-Clause] License"),
    "BSD-3-Clause": ("permissive", "the [BSD 3-Clause] License"),
    "Apache-2.0": (
        "permissive",
        "the [Apache License], Version [2].0",
        "the [Apache 2].0 License",
    ),
    "MPL-2.0": ("copyleft", "the [Mozilla Public License], version [2].0"),
    "LGPL-2.1": ("copyleft", "the GNU [Lesser General Public License], version [2.1]"),
    "LGPL-3.0": ("copyleft", "the GNU [Lesser General Public License], version [3]"),
    "GPL-2.0": (
        "copyleft",
        "the [GNU General Public License], version [2]",
        "the [GPLv2]",
    ),
    "GPL-3.0": (
        "copyleft",
        "the [GNU General Public License], version [3]",
        "the [GPLv3]",
    ),
    "AGPL-3.0": ("copyleft", "the GNU [Affero General Public License], version [3]"),
    "LicenseRef-Proprietary": ("proprietary",),
}

# Creative Commons licenses: the category for each set of conditions, spelling variants, and versions.
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}
_CC_CONDITIONS = {
    "BY": ["Attribution"],
    "SA": ["ShareAlike", "Share Alike"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivative Works"],
    "NC": ["NonCommercial", "Non-Commercial"],
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
    [GNU {}General Public License] as published by the Free Software Foundation, either [version {}] of the License,
    or (at your option) any later version."""

_BSD_GRANT = """[Redistribution and use] in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

# Standard headers and grant clauses that the licenses ask authors to include.
_HEADERS = {
    "Unlicense": """This is free and unencumbered software released into the [public domain]. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    "MIT": """Permission is hereby granted, [free of charge], to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee]
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors
        may be used to [endorse or promote] products derived from this software without specific prior written
        permission.""",
    "Apache-2.0": """Licensed under the [Apache License], Version [2].0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2].0. If a copy
        of the MPL was not distributed with this file, You can obtain one at""",
    "LGPL-2.1": _GNU_HEADER.format("Lesser ", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser ", "3"),
    "GPL-2.0": _GNU_HEADER.format("", "2"),
    "GPL-3.0": _GNU_HEADER.format("", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero ", "3"),
    "LicenseRef-Proprietary": "[All rights reserved].",
}

# Opening lines of the full texts of the longer licenses.
_PREAMBLES = {
    "CC0-1.0": "Creative Commons Legal Code [CC0 1.0 Universal]",
    "Apache-2.0": "[Apache License Version 2.0, January 2004]",
    "MPL-2.0": "[Mozilla Public License Version 2.0 1. Definitions]",
    "LGPL-2.1": "[GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999]",
    "LGPL-3.0": "[GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007]",
    "GPL-2.0": "[GNU GENERAL PUBLIC LICENSE Version 2, June 1991]",
    "GPL-3.0": "[GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007]",
    "AGPL-3.0": "[GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007]",
}


def _generate_cc_templates() -> Iterator[Template]:
    for (conditions, category), version in product(
        _CC_CATEGORIES.items(), _CC_VERSIONS
    ):
        key = f"CC-{conditions}-{version}"
        yield Template(key, category, f"[CC {conditions} {version}]")
        for spellings in product(
            *(_CC_CONDITIONS[condition] for condition in conditions.split("-"))
        ):
            yield Template(
                key,
                category,
                f"under a [Creative Commons {'-'.join(spellings)} {version}] License",
            )


CATEGORY_BY_LICENSE = {
    key: category for key, (category, *_) in _LICENSE_NAMES.items()
} | {key: category for key, category, _ in _generate_cc_templates()}

TEMPLATES = (
    *(
        Template(key, category, f"Licensed under {name}")
        for key, (category, *names) in _LICENSE_NAMES.items()
        for name in names
    ),
    *_generate_cc_templates(),
    *(
        Template(key, CATEGORY_BY_LICENSE[key], text)
        for key, text in (*_HEADERS.items(), *_PREAMBLES.items())
    ),
)
