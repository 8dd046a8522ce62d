"""Known licence texts and notices. Names are SPDX identifiers.

The short texts stand here, the long ones in ``licence_files`` under their names. The text of a
GNU licence does not say whether later versions are allowed, so it has the name for its own
version only; notices that allow them have the other name.
"""

from __future__ import annotations

import re
from importlib import resources
from itertools import product

_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE.
"""

_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

LICENCE_TEXTS: list[tuple[str, str]] = [
    ("MIT", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
""" + _WARRANTY),
    ("ISC", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
""" + _ISC_WARRANTY),
    ("0BSD", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted.
""" + _ISC_WARRANTY),
    ("BSD-2-Clause", _BSD_START + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_START + _BSD_NO_ENDORSEMENT + _BSD_WARRANTY),
    ("Apache-2.0", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

# Titles that short texts often have above them.
_TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "0BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License",
                     'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License",
                     'BSD 3-Clause "New" or "Revised" License'),
    "Zlib": ("zlib License", "The zlib License"),
}

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# The publisher of the GNU licences has moved; each copy has the address of its time.
_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor,\s+Boston,? MA\s+02110-1301\s+USA"
_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)
_WRITE_TO = r"write to the Free\s+Software\s+Foundation,\s+Inc\.,\s+"

# Names of licences in notices, after "licensed under" and the like.
_NAMES = {
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License", "ISC"),
    "0BSD": ("BSD Zero Clause License", "0BSD License", "0BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License",
                     "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License",
                     "Modified BSD License", "Revised BSD License", "BSD-3-Clause"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0",
                   "Apache 2.0 License", "Apache 2.0", "Apache Software License 2.0"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1",
                "Mozilla Public License, v. 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0",
                "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0",
                "MPL v2.0"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "Eclipse Public License 1.0",
                "Eclipse Public License v1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License 2.0",
                "Eclipse Public License v2.0", "EPL 2.0"),
    "EUPL-1.2": ("European Union Public Licence 1.2", "European Union Public Licence, Version 1.2",
                 "EUPL 1.2", "EUPL v1.2"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, Version 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "OFL-1.1": ("SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "OFL 1.1"),
    "Zlib": ("zlib License",),
    "Unlicense": ("Unlicense",),
    "WTFPL": ("WTFPL",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "CC0", "Creative Commons Zero v1.0 Universal",
                "Creative Commons CC0 1.0 Universal License",
                "Creative Commons CC0 1.0 Universal Public Domain Dedication"),
}
_GNU = [
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_SUBJECTS = ("", *(f"This {x} is " for x in ("work", "project", "software", "program", "library",
                                             "package", "file", "code", "document")))
_VERBS = ("licensed", "released", "distributed", "available")
_UNDER = ("under ", "under the ", "under the terms of the ")


def _long_texts() -> list[tuple[str, str]]:
    """The texts of ``licence_files``, whole and without the parts that copies often lack."""
    out = []
    for file in resources.files(__package__).joinpath("licence_files").iterdir():
        if not file.name.endswith(".txt"):
            continue
        name, whole = file.name[:-4], file.read_text(encoding="utf-8")
        texts = [whole]
        if _END_OF_TERMS in whole:
            terms = whole.split(_END_OF_TERMS)[0]
            texts += [terms, terms + _END_OF_TERMS]
        if name.startswith("CC-"):
            texts.append(re.split(r"(?m)^=+$", whole)[2])
        if re.search(_ADDRESS, whole):
            texts = [copy for text in texts for copy in _with_addresses(text)]
        out += [(name, text) for text in texts]
    return out


def _with_addresses(text: str) -> list[str]:
    """A GNU licence as published over the years: address at the top, where to write to, and the
    name in the sample signature."""
    tops = (*_ADDRESSES, "<https://fsf.org/>")
    ends = (*(f"write to the Free Software Foundation, Inc., {a}" for a in _ADDRESSES),
            "see <https://www.gnu.org/licenses/>")
    return [re.sub(_ADDRESS, top, re.sub(_WRITE_TO + _ADDRESS, end, text), count=1)
            .replace("Ty Coon", signed) if re.search(_WRITE_TO, text)
            else re.sub(_ADDRESS, top, text, count=1)
            for top, end, signed in product(tops, ends, ("Ty Coon", "Moe Ghoul"))]


def _gnu_names() -> list[tuple[str, str]]:
    out = []
    for short, long, versions in _GNU:
        for version in versions:
            full = version if "." in version else f"{version}.0"
            for v in {version, full}:
                for name in (f"{long}, version {v}", f"{long} v{v}", f"{long} {v}", f"{short} {v}",
                             f"{short}v{v}", f"{short} v{v}", f"{short} version {v}",
                             f"GNU {short} {v}", f"GNU {short}v{v}", f"GNU {short} v{v}"):
                    out += [(f"{short}-{full}-only", name), (f"{short}-{full}-only", f"{name} only"),
                            (f"{short}-{full}-or-later", f"{name} or later"),
                            (f"{short}-{full}-or-later", f"{name} or any later version")]
    return out


def _creative_commons_names() -> list[tuple[str, str]]:
    return [(f"CC-{short}-{v}", name) for short, long in _CREATIVE_COMMONS.items()
            for v in ("2.0", "2.5", "3.0", "4.0")
            for name in (f"CC {short} {v}", f"CC {short} {v} License", f"Creative Commons {long} {v}",
                         f"Creative Commons {long} {v} License",
                         *(f"Creative Commons {long} {v} {kind}{end}" for end in ("", " License")
                           for kind in ("International", "Unported", "Generic")))]


def _gnu_headers() -> list[tuple[str, str]]:
    """The notices that the GNU licences ask for at the start of each file."""
    out = []
    for short, long, versions in _GNU:
        if short == "GFDL":
            continue
        for version, thing, later in product(versions, ("program", "library", "software"), (0, 1)):
            full = version if "." in version else f"{version}.0"
            which = (f"either version {version} of the License, or (at your option) any later version"
                     if later else f"version {version} of the License")
            grant = (f"This {thing} is free software; you can redistribute it and/or modify it under "
                     f"the terms of the {long} as published by the Free Software Foundation, {which}.")
            warranty = (f"This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY "
                        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
                        f"PARTICULAR PURPOSE. See the {long} for more details.")
            copy = f"You should have received a copy of the {long} along with this {thing}. If not, "
            ends = ("see <https://www.gnu.org/licenses/>", "see <https://gnu.org/licenses/>",
                    *(f"write to the Free Software Foundation, Inc., {a}" for a in _ADDRESSES))
            name = f"{short}-{full}-{'or-later' if later else 'only'}"
            out += [(name, grant), (name, f"{grant} {warranty}"),
                    *((name, f"{grant} {warranty} {copy}{end}") for end in ends)]
    return out


_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def _notices() -> list[tuple[str, str]]:
    names = [(k, name) for k, group in _NAMES.items() for name in group]
    names += _gnu_names() + _creative_commons_names()
    leads = ["".join((subject, verb, " ", under))
             for subject, verb, under in product(_SUBJECTS, _VERBS, _UNDER)]
    identifiers = {k for k, _ in names} | {k for k, _ in _long_texts()}
    return [*((k, lead + name) for k, name in names for lead in leads),
            *((k, f"SPDX-License-Identifier: {k}") for k in identifiers),
            *((k, f"SPDX-License-Identifier: {k.removesuffix('-only')}") for k in identifiers
              if k.endswith("-only")),
            *_gnu_headers(), ("MPL-2.0", _MPL_HEADER)]


def known_texts() -> list[tuple[str, str]]:
    """All known texts and notices as (name, text)."""
    long = _long_texts()
    titled = [(name, f"{title}\n{text}") for name, text in LICENCE_TEXTS + long
              if len(text) > 400 for title in _TITLES.get(name, ())]
    return LICENCE_TEXTS + long + titled + _notices()


# Spellings that count as the same word in a licence.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "modelled": "modeled",
    "offence": "offense",
    "organisation": "organization",
    "organisations": "organizations",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
    "https": "http",
}
