"""Standard licence texts and file headers to compare files with.

Each ``<licence>.txt`` file beside this module is a licence as published. Licences without a file are told
from their closest relative by the passages in which the two differ. That gives the words and counts that a
comparison needs, not a text to quote.
"""

from __future__ import annotations

import re
from importlib import resources

_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED"""
_NETWORK_USE = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network an opportunity to receive
the Corresponding Source of your version by providing access to the Corresponding Source from a network server
at no charge, through some standard or customary means of facilitating copying of software.

  14. Revised"""
_NON_COMMERCIAL = """NonCommercial means not primarily intended for or directed towards commercial advantage or monetary
compensation. Reproduce and Share the Licensed Material, in whole or in part, for NonCommercial purposes only;
and produce, reproduce, and Share Adapted Material for NonCommercial purposes only."""


def _part(text: str, start: str, end: str) -> str:
    return text[text.index(start) : text.index(end, text.index(start)) + len(end)]


def licence_texts() -> list[tuple[str, str]]:
    """Licence identifier and text; a licence with a usual file header has one row more for it."""
    files = (f for f in resources.files(__name__).iterdir() if f.name.endswith(".txt"))
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in files}
    affero = lambda text: text.replace("GNU General Public", "GNU Affero General Public").replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC")

    texts["0BSD"] = re.sub(r", provided that .*? all copies", "", texts["ISC"]).replace("ISC License", "BSD Zero Clause License")
    texts["BSD-3-Clause"] = texts["BSD-2-Clause"].replace("THIS SOFTWARE IS PROVIDED", _THIRD_CLAUSE, 1)
    own_terms = re.sub(r"(?s)  13\. Use with.*?  14\. Revised", "@", texts["GPL-3.0"])
    texts["AGPL-3.0"] = affero(own_terms).replace("@", _NETWORK_USE, 1)
    by = re.sub(r"(?s)\n  c\. BY-SA Compatible.*?(?=\n  d\. )|\n  g\. License Elements.*?(?=\n  h\. )|\n  b\. ShareAlike\..*?(?=\n\n\n)", "", texts["CC-BY-SA-4.0"])
    texts["CC-BY-4.0"] = by.replace("-ShareAlike", "")
    texts["CC-BY-NC-4.0"] = by.replace("-ShareAlike", "-NonCommercial") + _NON_COMMERCIAL

    gpl = _part(texts["GPL-3.0"], "This program is free software", "gnu.org/licenses/")
    headers = {
        "AGPL-3.0": affero(gpl),
        "Apache-2.0": _part(texts["Apache-2.0"], "Licensed under the Apache", "limitations under the License."),
        "GPL-2.0": _part(texts["GPL-2.0"], "This program is free software", "Free Software Foundation, Inc."),
        "GPL-3.0": gpl,
        "LGPL-2.1": _part(texts["LGPL-2.1"], "This library is free software", "Free Software\n    Foundation"),
        "LGPL-3.0": gpl.replace("General Public", "Lesser General Public"),
        "MPL-2.0": _part(texts["MPL-2.0"], "This Source Code Form is subject", "mozilla.org/MPL/2.0/"),
    }
    return sorted([*texts.items(), *headers.items()])
