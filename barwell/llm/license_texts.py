"""Licence texts, headers and notices to look for, as their publishers word them.

Square brackets mark words that tell a licence or version from its relatives. Very long
licences are recognised by their title and by the header that they tell authors to use.
"""

AS_IS = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
VERBATIM = """
    Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."""
FREE_SOFTWARE = """
    {what} is free software; you can redistribute it and/or modify it under the terms of the [GNU {name} License] as
    published by the Free Software Foundation; either [version {version}] of the License, or (at your option) any later version."""

TEXTS = [
    ("MIT", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""),
    ("ISC", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", BSD + AS_IS),
    ("BSD-3-Clause", BSD + """
        [Neither the name of] the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""" + AS_IS),
    ("Zlib", """
        This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
        for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote
        the original software."""),
    ("Unlicense", """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means."""),
    ("BSL-1.0", """
        Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
        execute, and transmit the Software, and to prepare derivative works of the Software"""),
    ("Apache-2.0", """
        Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License."""),
    ("Apache-2.0", "[Apache License Version 2.0], January 2004 TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", """
        This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was
        not distributed with this file, You can obtain one at"""),
    *[(spdx, FREE_SOFTWARE.format(what=what, name=name, version=version)) for spdx, what, name, version in (
        ("GPL-2.0", "This program", "General Public", "2"),
        ("GPL-3.0", "This program", "General Public", "3"),
        ("LGPL-2.1", "This library", "Lesser General Public", "2.1"),
        ("LGPL-3.0", "This library", "Lesser General Public", "3"),
        ("AGPL-3.0", "This program", "Affero General Public", "3"),
    )],
    *[(spdx, f"[GNU {title}] Copyright (C) Free Software Foundation, Inc. {VERBATIM}") for spdx, title in (
        ("GPL-2.0", "General Public License Version 2"),
        ("GPL-3.0", "General Public License Version 3"),
        ("LGPL-2.1", "Lesser General Public License Version 2.1"),
        ("LGPL-3.0", "Lesser General Public License Version 3"),
        ("AGPL-3.0", "Affero General Public License Version 3"),
    )],
]

# How short notices name a licence.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GNU GPL v2", "GPL version 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GNU GPL v3", "GPL version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL version 3"],
    "CC0-1.0": ["CC0 1.0"],
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
OPENINGS = ("Licensed under the", "Released under the")


def templates() -> list[tuple[str, str]]:
    """(licence, text) of everything to look for: long texts, and notices made of an opening and a name."""
    names = [(spdx, name) for spdx, all_names in NAMES.items() for name in all_names]
    for version in ("3.0", "4.0"):
        for short, long in CREATIVE_COMMONS.items():
            names += [(f"CC-{short}-{version}", name) for name in (
                f"CC {short} {version}", f"CC-{short}-{version}", f"Creative Commons {long} {version}")]
    return [*TEXTS, *((spdx, f"{opening} [{name}]") for spdx, name in names for opening in OPENINGS)]
