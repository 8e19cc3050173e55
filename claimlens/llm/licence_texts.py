"""Public licence texts and the one-line notices that stand for a licence.

Longer texts are the files of ``licence_files``, named by licence; what follows
an underscore tells wordings of one licence apart.
"""

import re
from importlib.resources import files

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_0BSD = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted."""

_AUTHOR_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

_TERMS_END = "END OF TERMS AND CONDITIONS"
_FSF_ADDRESS = r"51 Franklin St(reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
_FORMER_FSF_ADDRESS = "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"


def _editions(text: str) -> set[str]:
    """``text`` as it circulates: with the publisher's former address, without the appendix, one line a paragraph.

    A copyright line is left out of comparisons, so what shares its line matters.
    """
    found = {text, re.sub(_FSF_ADDRESS, _FORMER_FSF_ADDRESS, text)}
    found |= {t[:t.index(_TERMS_END) + len(_TERMS_END)] for t in found if _TERMS_END in t}
    return found | {re.sub(r"(?<=\S)[ \t]*\n[ \t]*(?=\S)", " ", t) for t in found}


def _published() -> list[tuple[str, str]]:
    """Licence and text of every edition of the texts in ``licence_files``."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files(__package__) / "licence_files").iterdir()}
    texts |= {f"{name}_titled": f"{name.replace('-', ' ', 1)} License\n\n{texts[name]}"
              for name in ("BSD-2-Clause", "BSD-3-Clause")}
    return [(name.split("_")[0], edition) for name in sorted(texts) for edition in sorted(_editions(texts[name]))]


KNOWN_TEXTS = (
    ("MIT", _MIT),
    ("MIT", "MIT License\n\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC + "\n\n" + _AUTHOR_DISCLAIMER),
    ("ISC", "ISC License\n\n" + _ISC + "\n\n" + _AUTHOR_DISCLAIMER),
    ("0BSD", _0BSD + "\n\n" + _AUTHOR_DISCLAIMER),
    ("Zlib", _ZLIB),
    ("Zlib", "zlib License\n\n" + _ZLIB),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    *_published(),
)
