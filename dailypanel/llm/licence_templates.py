"""Licence statements and notices that texts are compared with.

The wording is that of the licences' own notices; names and years that vary
are left out. Licences of one family differ in a word or two, so every member
has its own texts: a missing one would be taken for its neighbour.
"""

from itertools import product

WARRANTY_MIT = (
    'The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to '
    "the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the "
    "authors or copyright holders be liable for any claim, damages or other liability, whether in an action of "
    "contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings "
    "in the Software."
)

#: Parts of the names of Creative Commons licences, as they are and were spelt.
ELEMENTS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "SA": ("ShareAlike", "Share Alike"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs", "No Derivative Works"),
}


def creative_commons() -> list[tuple[str, str]]:
    """Short and long notices of every Creative Commons licence and version."""
    out = []
    for (version, kind), code in product(
        (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")),
        ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"),
    ):
        licence = f"CC-{code}-{version}"
        out.append((licence, f"Licensed under CC {code} {version}."))
        order = "BY-ND-NC" if licence == "CC-BY-NC-ND-1.0" else code  # this one's name has them the other way round
        for article, *name in product(("a", "the"), *(ELEMENTS[e] for e in order.split("-"))):
            title = f"{'-'.join(name)} {version} {kind}"
            out.append((licence, f"This work is licensed under {article} Creative Commons {title} License."))
    return out


def gnu() -> list[tuple[str, str]]:
    """Short and long notices of the GNU licences."""
    out = []
    for licence, name, version in (
        ("GPL-1.0", "General", "1"),
        ("GPL-2.0", "General", "2"),
        ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.0", "Lesser General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3"),
    ):
        out.append((licence, f"This work is licensed under the GNU {name} Public License, version {version}."))
        out += [
            (
                licence,
                f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
                f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
                "(at your option) any later version.",
            )
            for work in ("program", "library")
        ]
    return out


#: (licence, text), several texts to a licence.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
        "the specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. " + WARRANTY_MIT,
    ),
    *gnu(),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    *creative_commons(),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
)
