"""Whole license notices, and short ones that name a license."""

from __future__ import annotations

_AS_IS = "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"
_MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_AS_IS = "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."

_BSD_TWO = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_CREDIT = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization."
_BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_AS_IS = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."

_APACHE = "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"
_APACHE_REST = "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."


def _gnu(license_name: str, version: str, subject: str = "program") -> list[str]:
    """The terms alone, and with the disclaimer that follows them."""
    terms = f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the {license_name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    rest = f"This {subject} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {license_name} for more details. You should have received a copy of the {license_name} along with this {subject}. If not, see"
    only = f"This {subject} is free software; you can redistribute it and/or modify it under the terms of the {license_name} version {version} as published by the Free Software Foundation."
    return [terms, f"{terms} {rest}", only]


#: How short notices name a license. A name without a version stands for itself.
NAMES = {
    "MIT": ["the MIT License"],
    "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0"],
}
for _short, _long, _versions in (("GPL", "GNU General Public License", "2 3"), ("LGPL", "GNU Lesser General Public License", "2.1 3"), ("AGPL", "GNU Affero General Public License", "3")):
    NAMES[_short] = [f"the {_long}"]
    for _version in _versions.split():
        _full = _version if "." in _version else f"{_version}.0"
        NAMES[f"{_short}-{_full}"] = [f"the {_long}{how}{v}" for v in dict.fromkeys([_version, _full]) for how in (", version ", " v", " ")] + [f"the {_short}v{_version}", f"the {_short}-{_full}"]
for _kind, _words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version, _where in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        NAMES[f"CC-{_kind}-{_version}"] = [f"CC {_kind} {_version}", f"CC-{_kind}-{_version}", f"a Creative Commons {_words} {_version} {_where} License"]

_WHOLE = {
    "MIT": [f"{_MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. {_AS_IS}"],
    "MIT-0": [f"{_MIT_GRANT}. {_AS_IS}"],
    "ISC": [f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_AS_IS}"],
    "0BSD": [f"{_ISC_GRANT}. {_ISC_AS_IS}"],
    "BSD-2-Clause": [f"{_BSD_TWO} {_BSD_AS_IS}"],
    "BSD-3-Clause": [f"{_BSD_TWO} 3. {_BSD_NAMES} {_BSD_AS_IS}"],
    "BSD-4-Clause": [f"{_BSD_TWO} {_BSD_CREDIT} 4. {_BSD_NAMES} {_BSD_AS_IS}"],
    "Apache-2.0": [_APACHE, f"{_APACHE} {_APACHE_REST}"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"],
    "GPL-2.0": _gnu("GNU General Public License", "2"),
    "GPL-3.0": _gnu("GNU General Public License", "3"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3", "library"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3"),
}


def _notices(name: str) -> list[str]:
    short = [f"{lead} {said}." for said in NAMES.get(name, []) for lead in ("Released under", "Licensed under", "This work is licensed under")]
    return short[:1] + _WHOLE.get(name, []) + short[1:]


#: Notices by the license that they name.
NOTICES = {name: _notices(name) for name in dict.fromkeys([*NAMES, *_WHOLE])}
#: In notices, the words that tell a license from others of almost the same text.
TELLING = "|".join([
    r"(?:GNU|Mozilla|Creative Commons|Apache|CC|BSD|MIT|ISC|(?:[23]-Clause|Simplified|New|Modified) BSD)\b(?:[ ,]+(?:[\w-]*Clause|Lesser|Affero|General|Public|Attribution[\w-]*|BY[\w-]*|Version|v\.|v?[0-9][0-9.]*|License)(?![\w-]))+",
    r"\b(?:L|A)?GPL(?:v|-)[0-9.]+\b|\bCC-BY[\w.-]*[0-9]",
    r"either version [0-9.]+",
    r"this permission notice shall be included", r"provided that the above copyright notice", r"Redistributions in binary form must reproduce",
    r"endorse or promote products", r"advertising materials mentioning",
])
