"""Built-in license texts, headers and notices, keyed by SPDX identifier."""

import re
from collections.abc import Iterator
from itertools import product

# Full standard texts of short licenses, and standard headers of long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.
"""

# Maps each SPDX identifier to its text and the optional titles that may precede it.
LICENSE_TEXTS = {
    "MIT": (_MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "ISC": (
        _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
        ["ISC License", "The ISC License"],
    ),
    "0BSD": (
        _ISC_GRANT + _ISC_DISCLAIMER,
        ["BSD Zero Clause License", "Zero-Clause BSD"],
    ),
    "BSD-2-Clause": (_BSD_CONDITIONS + _BSD_DISCLAIMER, ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        ["BSD 3-Clause License"],
    ),
    "Apache-2.0": (_APACHE_HEADER, []),
    "MPL-2.0": (_MPL_HEADER, []),
}
# Accepted substitutes for "COPYRIGHT HOLDER(S)" in the BSD disclaimer.
BSD_PROVIDERS = ("REGENTS", "AUTHOR", "AUTHORS")
GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
CREATIVE_COMMONS_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")
# Phrases that precede the license name in a one-sentence notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
ALL_RIGHTS_RESERVED = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for short_name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        yield short_name, f"the {short_name} License"
    for license_id, name in (
        ("Apache-2.0", "Apache License"),
        ("MPL-2.0", "Mozilla Public License"),
    ):
        yield license_id, f"the {name}, Version 2.0"
        yield license_id, f"the {name} 2.0"
    for short_name, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            yield f"{short_name}-{float(version)}-only", f"the {name}, version {version}"
            yield f"{short_name}-{float(version)}-only", f"the {name} v{float(version)}"
    for terms, version in product(CREATIVE_COMMONS_TERMS, CREATIVE_COMMONS_VERSIONS):
        yield f"CC-{terms}-{version}", f"CC {terms} {version}"
    yield "CC0-1.0", "CC0 1.0"


def iter_known_licenses() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every recognized variant of a license text, header or notice."""
    yield ALL_RIGHTS_RESERVED
    for license_id, (body, titles) in LICENSE_TEXTS.items():
        for title, rights_notice in product(
            ["", *titles], ["", ALL_RIGHTS_RESERVED[1]]
        ):
            yield license_id, f"{title}\n{rights_notice}\n{body}"
        if license_id.startswith("BSD"):
            for provider, rights_notice in product(
                BSD_PROVIDERS, ["", ALL_RIGHTS_RESERVED[1]]
            ):
                yield license_id, f"{rights_notice}\n{re.sub('COPYRIGHT HOLDERS?', provider, body)}"
    for short_name, (name, versions) in GNU_LICENSES.items():
        for version, work_type in product(versions, ("program", "library")):
            header = _GNU_HEADER.format(work=work_type, name=name, version=version)
            yield f"{short_name}-{float(version)}-or-later", header
    for (license_id, name), prefix in product(_iter_license_names(), NOTICE_PREFIXES):
        yield license_id, f"{prefix} {name}."
    for license_id in dict(_iter_license_names()):
        yield license_id, f"SPDX-License-Identifier: {license_id}"
