"""Templates for license detection: identifiers, names, standard notices and full texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from stratafit.session import create_local_dataframe

# The texts below are quoted from the published licenses and must not be edited.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
    ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
    by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# Template texts for each license, keyed by SPDX identifier.
LICENSE_TEMPLATES = {
    "MIT": (
        "under the MIT License",
        "MIT License Copyright",
        "The MIT License (MIT)",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
        """each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free,
        irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly
        perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form""",
    ),
    "BSD-2-Clause": (_BSD_CONDITIONS, f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    "Zlib": (
        """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this
        software must not be misrepresented; you must not claim that you wrote the original software. If you use this
        software in a product, an acknowledgment in the product documentation would be appreciated but is not
        required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
        the original software. 3. This notice may not be removed or altered from any source distribution.""",
    ),
    "MPL-2.0": (
        "subject to the terms of the Mozilla Public License, v. 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    "LGPL": ("GNU Lesser General Public License",),
    "AGPL-3.0": ("GNU Affero General Public License",),
    "GFDL": ("GNU Free Documentation License",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
        """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "All-Rights-Reserved": ("All rights reserved",),
}

# GNU licenses as (identifier, name, version).
GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons license names (short name to full name) and versions.
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")


def common_license_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as (`license`, `text`) rows, plus an SPDX tag row for each license."""
    rows = list(_iter_templates())
    spdx_tags = [(name, f"SPDX-License-Identifier: {name}") for name in dict(rows)]
    return create_local_dataframe(
        spark, rows + spdx_tags, "license string, text string"
    )


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of full license texts as (`license`, `text`) rows, taking each license name from its file name."""
    files = spark.read.text(str(folder), wholetext=True)
    return files.selectExpr(
        r"regexp_replace(_metadata.file_name, r'\.txt$', '') AS license",
        "value AS text",
    )


def _iter_templates() -> Iterator[tuple[str, str]]:
    yield from (
        (name, text) for name, texts in LICENSE_TEMPLATES.items() for text in texts
    )
    for identifier, name, version in GNU_LICENSES:
        yield identifier, f"{name}, version {version}"
        yield identifier, _GNU_NOTICE.format(name=name, version=version)
    for (short_name, full_name), version in product(
        CREATIVE_COMMONS_TERMS.items(), CREATIVE_COMMONS_VERSIONS
    ):
        yield from (
            (f"CC-{short_name}-{version}", f"{name} {version}")
            for name in (f"CC {short_name}", f"Commons {full_name}")
        )
