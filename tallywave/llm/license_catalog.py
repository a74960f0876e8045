"""Licence catalogue keyed by SPDX identifier: digests of long licences, full short texts, headers and notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.runtime import create_small_dataframe

# The published text of each licence or standard header, without its copyright line.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_2_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"
BSD_3_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_NO_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}"

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

GPL_3_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_LICENSE_TEXTS = {
    "Apache-2.0": [APACHE_HEADER, APACHE_HEADER.partition("\n\n")[0]],
    "BSD-2-Clause": [BSD_2_CLAUSE],
    "BSD-3-Clause": [BSD_3_CLAUSE],
    "GPL-2.0-or-later": [GPL_3_HEADER.replace("version 3", "version 2")],
    "GPL-3.0-or-later": [GPL_3_HEADER],
    "ISC": [ISC, ISC.partition("\n\n")[0]],
    "MIT": [MIT, MIT.partition("\n\n")[0]],
    "MPL-2.0": [MPL_HEADER],
}

# The canonical_sha256 that `scan_licenses` reports for the published text of each long licence.
LONG_LICENSE_DIGESTS = {
    "Apache-2.0": "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    "Artistic-1.0-Perl": "072bf4c90ccc93c1f11a7e3286c57d8cf392ea99942ddb3816c299cfebbc6100",
    "CC0-1.0": "6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea",
    "GFDL-1.2": "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",
    "GFDL-1.3": "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",
    "GPL-1.0": "d6dd2e2ef589da2bc59a536d1062318ee792c6c1a6dc55e518cec149a859d6a7",
    "GPL-2.0": "d1b6f1ad9f103bb3e13064789167f83386f52867f64064a3c360e4b3fe2d172e",
    "GPL-3.0": "b9f4844a90d43a00c24f2bd4fad39059ae8dc75f427cbe7c3a815f85e4f72ebf",
    "LGPL-2.0": "23ea9e4eaaf4fc7e9f4e487ec5e40db438eb3506aad3c21bc596ee6d7b132056",
    "LGPL-2.1": "e5e2e5cd67ccf54320313a1f389251935ab848290e99caef0d9cb3a996791685",
    "LGPL-3.0": "b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59",
    "MPL-1.1": "c202efd34f0ebad544d7f6488dd4d2419fb80f218fc3004e2f80f2976442138c",
    "MPL-2.0": "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
}
# Digests of the same texts without the appendix after END OF TERMS AND CONDITIONS, which licence files often omit.
LONG_LICENSE_TERMS_DIGESTS = {
    "Apache-2.0": "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    "GPL-1.0": "e5ed0ce07ed9d3ff752c39b4bbce8d851742315fb9214264e26af27f77bc178b",
    "GPL-2.0": "2a11f3c702bf3c671da9265de1409820da83b9d75424efe64a27cf55b5a23cc2",
    "GPL-3.0": "526a01de97784f2b49c167dfefbec19a7f2ee390c39ec90e226afb0de5c369d0",
    "LGPL-2.0": "d8cff56dd89207baf11140eb411994d37fa8b78d3d80297eb71d8da8b7e867bc",
    "LGPL-2.1": "f1a17f49391f81a345d7b732a3fd42883522eabdf4d27701a0baf4ff968cda76",
}

# Licence families with their full names and versions.
_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "Apache": ("Apache License", ["1.1", "2.0"]),
    "CC-BY": ("Creative Commons Attribution", ["3.0", "4.0"]),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
}
_UNVERSIONED = ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Zlib")
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
_NOTICE_VERBS = ("licensed under", "released under", "distributed under")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _iter_license_aliases() -> Iterator[tuple[str, str]]:
    for license_id in _UNVERSIONED:
        yield from (
            (license_id, f"{license_id} {suffix}") for suffix in ("", "License")
        )
    for family, (title, versions) in _FAMILIES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases = [
                f"{family} {version}",
                f"{family} {version} License",
                f"{family} v{short_version}",
                f"{title} {version}",
            ]
            aliases += [
                f"{title} {prefix} {number}"
                for prefix, number in product(
                    ("v", "version"), (version, short_version)
                )
            ]
            aliases.append(f"{title} {version} International License")
            yield from ((f"{family}-{version}", alias) for alias in aliases)


def _entries() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, texts in _LICENSE_TEXTS.items():
        titles = (
            "",
            f"{license_id} License",
            f"The {license_id} License",
            f"The {license_id} License ({license_id})",
        )
        yield from (
            (license_id, f"{title}\n\n{text}") for title, text in product(titles, texts)
        )
    for license_id, alias in _iter_license_aliases():
        yield from (
            (license_id, " ".join(parts))
            for parts in product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, ("", "the", "a"), [alias]
            )
        )
    for license_id in {*_LICENSE_TEXTS, *dict(_iter_license_aliases())}:
        yield license_id, f"SPDX-License-Identifier: {license_id}"


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of license_id with text or canonical_sha256, including common licence notices."""
    rows = [(license_id, text, None) for license_id, text in _entries()]
    rows += [
        (license_id, None, digest)
        for license_id, digest in (
            *LONG_LICENSE_DIGESTS.items(),
            *LONG_LICENSE_TERMS_DIGESTS.items(),
        )
    ]
    return create_small_dataframe(
        spark, rows, "license_id string, text string, canonical_sha256 string"
    )


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read license_id and text from a directory of `<license_id>.txt` files, such as the SPDX License List."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    return spark.read.text(directory, wholetext=True).select(
        license_id, F.col("value").alias("text")
    )
