"""Default license notices and texts used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license and the minimum fraction of its words that a document must match."""

    label: str
    text: str
    min_coverage: float = 1.0


_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License,
or (at your option) any later version."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or agreed
to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

# Notices that are counted individually in reports.
BASE_NOTICES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Short notices require an exact match. Longer license texts allow partial matches because they may have been edited.
TEMPLATES = (
    *BASE_NOTICES,
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("mpl-2", "Mozilla Public License Version 2"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("mit", _MIT, 0.7),
    LicenseTemplate("apache-2", _APACHE, 0.7),
    LicenseTemplate("bsd-2", _BSD_CLAUSES, 0.8),
    LicenseTemplate("bsd-3", f"{_BSD_CLAUSES} {_BSD_ENDORSEMENT}", 0.8),
    LicenseTemplate("gpl-2", _GNU_HEADER.format(name="General", version=2), 0.8),
    LicenseTemplate("gpl-3", _GNU_HEADER.format(name="General", version=3), 0.8),
    LicenseTemplate(
        "lgpl-2.1", _GNU_HEADER.format(name="Lesser General", version=2.1), 0.8
    ),
    LicenseTemplate(
        "lgpl-3", _GNU_HEADER.format(name="Lesser General", version=3), 0.8
    ),
    LicenseTemplate(
        "agpl-3", _GNU_HEADER.format(name="Affero General", version=3), 0.8
    ),
    LicenseTemplate("isc", _ISC, 0.8),
    LicenseTemplate("mpl-2", _MOZILLA, 0.8),
    LicenseTemplate("unlicense", _UNLICENSE, 0.8),
)
