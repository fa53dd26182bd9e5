"""Licence notices to look for in documents: the wording that projects and pages put on their work.

Keys are SPDX identifiers, with a suffix where one licence has several wordings.  Words in
braces tell a licence or version from its neighbours.  Short licences stand here in full or with
the grant that marks them, long ones with their notice and with the heading of their text.
"""

_GNU = ("This {thing} is free software: you can redistribute it and/or modify it under the terms of the {{GNU}} {name} "
        "Public License as published by the Free Software Foundation, either version {{{version}}} of the License, or "
        "(at your option) any later version.")
_VERBATIM = ("{{GNU}} {name} PUBLIC LICENSE {{Version}} {{{version}}}, {date} Free Software Foundation, Inc. Everyone is permitted "
             "to copy and distribute {{verbatim}} copies of this license document, but changing it is not allowed.")
_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are {permitted} provided that the "
    "following conditions are met: {Redistributions} of source code must retain the above copyright notice, this list of "
    "conditions and the following {disclaimer}. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
_PUBLIC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any {purpose} with or without {fee} is hereby granted"

NOTICES = {
    "Apache-2.0": "Licensed under the {Apache} License, Version {2.0}.",
    "Apache-2.0-header": (
        'Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."),
    "Apache-2.0-text": (
        "{Apache} License Version {2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION"),
    "MIT": "Released under the {MIT} License.",
    "MIT-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, {sublicense}, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "BSD-2-Clause-text": _REDISTRIBUTION,
    "BSD-3-Clause-text": (
        f"{_REDISTRIBUTION} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "{endorse} or promote products derived from this software without specific prior written permission."),
    "BSD-4-Clause-text": (
        f"{_REDISTRIBUTION} All {{advertising}} materials mentioning features or use of this software must display the "
        "following {acknowledgement}: This product includes software developed by the organization. Neither the name of "
        "the copyright holder nor the names of its contributors may be used to {endorse} or promote products derived from "
        "this software without specific prior written permission."),
    "ISC-text": f"{_PUBLIC_GRANT}, provided that the above copyright notice and this permission notice {{appear}} in all copies.",
    "0BSD-text": f"{_PUBLIC_GRANT}.",
    "Zlib-text": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to {alter} it and redistribute it freely, subject to the "
        "following restrictions:"),
    "BSL-1.0-text": (
        "Permission is hereby granted, free of charge, to any person or {organization} obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, '
        "and transmit the Software, and to prepare {derivative} works of the Software"),
    "Unlicense-text": "This is free and {unencumbered} software released into the public domain.",
    "MPL-2.0-header": (
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "MPL-1.1-header": (
        "The contents of this file are subject to the {Mozilla} Public License Version {1.1} (the \"License\"); you may not use "
        "this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    "EPL-2.0-header": (
        "This program and the accompanying materials are made available under the terms of the {Eclipse} Public License {2.0}"),
    "EPL-1.0-header": (
        "This program and the accompanying materials are made available under the terms of the {Eclipse} Public License {v1.0}"),
    "CC0-1.0-waiver": (
        "To the extent possible under law, the author has {waived} all copyright and related or neighboring rights to this work."),
    "CC0-1.0-text": "Creative Commons Legal Code {CC0} 1.0 {Universal}",
    "GPL-3.0": "This work is licensed under the {GNU} {General} Public License, version {3}.",
}

for _id, _thing, _name, _version, _date in (
        ("GPL-1.0", "program", "{General}", "1", "February 1989 Copyright (C) 1989"),
        ("GPL-2.0", "program", "{General}", "2", "June 1991 Copyright (C) 1989, 1991"),
        ("GPL-3.0", "program", "{General}", "3", "29 June 2007 Copyright (C) 2007"),
        ("LGPL-2.0", "library", "{Library} General", "2", "June 1991 Copyright (C) 1991"),
        ("LGPL-2.1", "library", "{Lesser} General", "2.1", "February 1999 Copyright (C) 1991, 1999"),
        ("LGPL-3.0", "library", "{Lesser} General", "3", "29 June 2007 Copyright (C) 2007"),
        ("AGPL-3.0", "program", "{Affero} General", "3", "19 November 2007 Copyright (C) 2007")):
    _short = _id.partition("-")[0]
    NOTICES[f"{_id}-header"] = _GNU.format(thing=_thing, name=_name, version=_version)
    NOTICES[f"{_id}-text"] = _VERBATIM.format(name=_name, version=_version, date=_date)
    NOTICES.setdefault(_id, f"This work is licensed under the {{GNU}} {_name} Public License, version {{{_version}}}.")
    NOTICES[f"{_id}-v"] = f"Licensed under the {{GNU}} {_name} Public License {{v{_id.partition('-')[2]}}}."
    NOTICES[f"{_id}-short"] = f"Licensed under the {{{_short}v{_version}}}."
    NOTICES[f"{_id}-id"] = f"Licensed under the {{{_id}}} license."

for _version in ("1.1", "1.2", "1.3"):
    NOTICES[f"GFDL-{_version}-header"] = (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the {GNU} Free {Documentation} "
        f"License, Version {{{_version}}} or any later version published by the Free Software Foundation")

for _id, _words in {
        "BSD-2-Clause": "{BSD} {2-Clause}", "BSD-3-Clause": "{BSD} {3-Clause}", "ISC": "{ISC}", "Zlib": "{zlib}",
        "BSL-1.0": "{Boost} Software", "MPL-2.0": "{Mozilla} Public License {2.0}", "MPL-1.1": "{Mozilla} Public License {1.1}",
        "EPL-2.0": "{Eclipse} Public License {2.0}", "EPL-1.0": "{Eclipse} Public License {1.0}", "Unlicense": "{Unlicense}",
        "Artistic-2.0": "{Artistic} License {2.0}", "WTFPL": "{WTFPL}", "CC0-1.0": "{CC0} 1.0 Universal"}.items():
    NOTICES[_id] = f"Licensed under the {_words}" + ("" if "License" in _words else " License") + "."

for _id, _names in {
        "BY": ["Attribution"], "BY-SA": ["Attribution-ShareAlike", "Attribution-Share} {Alike"],
        "BY-NC": ["Attribution-NonCommercial"], "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
        "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share} {Alike"],
        "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"]}.items():
    for _version, _scope in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        for _suffix, _name in zip(("", "-old"), _names, strict=False):
            NOTICES[f"CC-{_id}-{_version}{_suffix}"] = (
                f"This work is licensed under a Creative {{Commons}} {{{_name}}} {{{_version}}} {_scope} License.")
        NOTICES[f"CC-{_id}-{_version}-short"] = f"Licensed under {{CC}} {{{_id}}} {{{_version}}}."
