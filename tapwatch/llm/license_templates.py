"""Names and standard notice texts of common licences, as (label, text) pairs."""

# Generic names of the four most common licence families.
FAMILY_NAMES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# Names of specific versions, variants and other licences.
SPECIFIC_NAMES = (
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("mpl", "Mozilla Public License"),
    ("epl", "Eclipse Public License"),
    ("bsd-2-clause", "BSD 2-Clause"),
    ("bsd-3-clause", "BSD 3-Clause"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0"),
    ("all-rights-reserved", "All rights reserved"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
)
NAMES = FAMILY_NAMES + SPECIFIC_NAMES

_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
    later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
    even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more
    details."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

# Standard licence notices and permission grants found in source files.
NOTICES = (
    (
        "gpl-2.0",
        _GNU_NOTICE.format(
            work="program", name="GNU General Public License", version="2"
        ),
    ),
    (
        "gpl-3.0",
        _GNU_NOTICE.format(
            work="program", name="GNU General Public License", version="3"
        ),
    ),
    (
        "lgpl-2.1",
        _GNU_NOTICE.format(
            work="library", name="GNU Lesser General Public License", version="2.1"
        ),
    ),
    (
        "lgpl-3.0",
        _GNU_NOTICE.format(
            work="program", name="GNU Lesser General Public License", version="3"
        ),
    ),
    (
        "agpl-3.0",
        _GNU_NOTICE.format(
            work="program", name="GNU Affero General Public License", version="3"
        ),
    ),
    (
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
        above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    ),
    ("bsd-2-clause", _BSD_CONDITIONS),
    (
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    (
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)
