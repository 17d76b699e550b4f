"""Wording of common licences and of the notices that refer to them."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:"""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""

LGPL = GPL.replace("GNU General", "GNU Lesser General").replace("This program", "This library")
AGPL = GPL.replace("GNU General", "GNU Affero General")

BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

UNLICENSE = """This is free and unencumbered software released into the public domain."""

#: Wordings by licence name: full texts or headers first, then one-line notices.
TEMPLATES = {
    "MIT": [MIT, "Released under the MIT License.", "Licensed under the MIT License.",
            "This project is licensed under the terms of the MIT license."],
    "ISC": [ISC, "Licensed under the ISC License."],
    "BSD": [BSD_CONDITIONS, "Released under the BSD License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [BSD_ENDORSEMENT, "Licensed under the BSD 3-Clause License."],
    "Apache-2.0": [APACHE, "Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."],
    "GPL-2.0": [GPL.format(version=2), "This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [GPL.format(version=3), "This work is licensed under the GNU General Public License, version 3."],
    "LGPL-2.1": [LGPL.format(version="2.1"), "This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0": [LGPL.format(version=3), "This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": [AGPL.format(version=3), "This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": [MPL, "Licensed under the Mozilla Public License, version 2.0."],
    "Unlicense": [UNLICENSE],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.",
                "This work is dedicated to the public domain under CC0 1.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons "
                        "Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons "
                        "Attribution-NonCommercial-NoDerivatives 4.0 International License."],
}

#: Words that name another licence than the template's, or deny it, where the template does not have them.
TELLING = frozenset("affero lesser library noncommercial noderivatives noderivs sharealike nc nd sa not never "
                    "mit isc bsd apache mozilla gnu".split())
