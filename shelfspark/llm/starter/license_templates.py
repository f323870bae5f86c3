"""Templates for common licenses, labelled with their SPDX identifiers."""

from shelfspark.llm.licenses import Template

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PROPRIETARY = "proprietary"

# Creative Commons clause abbreviations and their full names.
_CC_CLAUSES = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_CATEGORIES = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-NC": RESTRICTED,
    "BY-ND": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}

# GNU licenses as (short name, qualifier in the full name, versions).
_GNU_LICENSES = (
    ("GPL", "", ("2.0", "3.0")),
    ("LGPL", "Lesser", ("2.1", "3.0")),
    ("LGPL", "Library", ("2.0",)),
    ("AGPL", "Affero", ("3.0",)),
)

_GFDL_NAME = "GNU Free Documentation License"

# License names as they appear in prose, with the keywords that must match exactly.
_LICENSE_NAMES = [
    ("MIT", PERMISSIVE, "the MIT License", "MIT License"),
    ("ISC", PERMISSIVE, "the ISC License", "ISC License"),
    ("Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0", "Apache 2.0"),
    ("Apache-2.0", PERMISSIVE, "the Apache License 2.0", "Apache 2.0"),
    ("Apache-2.0", PERMISSIVE, "the Apache 2.0 License", "Apache 2.0"),
    ("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", COPYLEFT, "the Mozilla Public License, Version 2.0", "Mozilla 2.0"),
    ("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0", "CC0"),
    ("EPL-2.0", COPYLEFT, "the Eclipse Public License 2.0", "Eclipse 2.0"),
    ("Artistic-2.0", PERMISSIVE, "the Artistic License 2.0", "Artistic 2.0"),
    *(
        (
            f"GFDL-{version}",
            COPYLEFT,
            f"the {_GFDL_NAME}, Version {version}",
            f"Documentation {version}",
        )
        for version in ("1.2", "1.3")
    ),
    *(
        (f"{short_name}-{version}", COPYLEFT, name, keywords)
        for short_name, qualifier, versions in _GNU_LICENSES
        for version in versions
        for name, keywords in (
            (
                f"the GNU {qualifier} General Public License, version {version}",
                f"GNU {qualifier} {version}",
            ),
            (f"the GNU {short_name}, version {version}", f"{short_name} {version}"),
            (f"the {short_name} {version}", f"{short_name} {version}"),
            (
                f"the {short_name}v{version.removesuffix('.0')}",
                f"{short_name}v{version.removesuffix('.0')}",
            ),
        )
    ),
    *(
        (f"CC-{clauses}-{version}", category, name, name)
        for clauses, category in _CC_CATEGORIES.items()
        for version in ("3.0", "4.0")
        for name in (
            f"CC {clauses} {version}",
            f"Creative Commons {'-'.join(map(_CC_CLAUSES.get, clauses.split('-')))} {version}",
        )
    ),
]

# Grant clauses and standard headers of commonly quoted licenses.
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at"""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} General Public License as published by the Free Software Foundation, either version {} of
    the License, or (at your option) any later version."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Opening and closing phrases of long license texts, with the keywords that must match exactly.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_END_OF_GFDL = "to permit their use in free software"
_FULL_TEXTS = [
    *(
        (
            spdx_id,
            COPYLEFT,
            f"GNU {qualifier} General Public License Version {version}, {date}",
            f"{qualifier} {version} {date}",
            closing,
        )
        for spdx_id, qualifier, version, date, closing in (
            ("GPL-1.0", "", "1", "February 1989", _END_OF_TERMS),
            ("GPL-2.0", "", "2", "June 1991", _END_OF_TERMS),
            ("GPL-3.0", "", "3", "29 June 2007", _END_OF_TERMS),
            ("LGPL-2.0", "Library", "2", "June 1991", _END_OF_TERMS),
            ("LGPL-2.1", "Lesser", "2.1", "February 1999", _END_OF_TERMS),
            (
                "LGPL-3.0",
                "Lesser",
                "3",
                "29 June 2007",
                "choose that version for the Library",
            ),
            ("AGPL-3.0", "Affero", "3", "19 November 2007", _END_OF_TERMS),
        )
    ),
    (
        "GFDL-1.2",
        COPYLEFT,
        f"{_GFDL_NAME} Version 1.2, November 2002",
        "1.2 2002",
        _END_OF_GFDL,
    ),
    (
        "GFDL-1.3",
        COPYLEFT,
        f"{_GFDL_NAME} Version 1.3, 3 November 2008",
        "1.3 2008",
        _END_OF_GFDL,
    ),
    (
        "Apache-2.0",
        PERMISSIVE,
        "Apache License Version 2.0, January 2004",
        "Apache 2004",
        _END_OF_TERMS,
    ),
    (
        "MPL-1.1",
        COPYLEFT,
        "Mozilla Public License Version 1.1 1. Definitions",
        "Mozilla 1.1 Definitions",
        "rather than the text found in the Original Code Source Code",
    ),
    (
        "MPL-2.0",
        COPYLEFT,
        "Mozilla Public License Version 2.0 1. Definitions",
        "Mozilla 2.0 Definitions",
        "You may add additional accurate notices of copyright ownership",
    ),
    (
        "CC0-1.0",
        PUBLIC_DOMAIN,
        "CC0 1.0 Universal",
        "CC0",
        "no duty or obligation with respect to this CC0 or use of the Work",
    ),
    (
        "Artistic-1.0",
        PERMISSIVE,
        "Artistic License Preamble The intent of this document is to state"
        " the conditions under which a Package may be copied",
        "Artistic",
        "",
    ),
]

_CATEGORY_BY_LICENSE = dict(entry[:2] for entry in [*_LICENSE_NAMES, *_FULL_TEXTS]) | {
    "Unlicense": PUBLIC_DOMAIN
}
_LICENSE_FIELDS = {f"License: {spdx_id}": spdx_id for spdx_id in _CATEGORY_BY_LICENSE}
_LICENSE_FIELDS |= {
    f"License: {name.removeprefix('the ')}": spdx_id
    for spdx_id, _, name, _ in _LICENSE_NAMES
}

TEMPLATES = (
    Template("MIT", PERMISSIVE, _MIT),
    Template("ISC", PERMISSIVE, _ISC),
    Template("BSD-2-Clause", PERMISSIVE, _BSD),
    Template("BSD-3-Clause", PERMISSIVE, _BSD + _BSD_THIRD_CLAUSE),
    Template("Apache-2.0", PERMISSIVE, _APACHE, "Apache"),
    Template("MPL-2.0", COPYLEFT, _MOZILLA, "Mozilla"),
    Template("Unlicense", PUBLIC_DOMAIN, _UNLICENSE, "unencumbered"),
    *(
        Template(
            f"{short_name}-{version}",
            COPYLEFT,
            _GNU_HEADER.format(qualifier, version),
            f"{qualifier} {version}",
        )
        for short_name, qualifier, versions in _GNU_LICENSES
        for version in versions
    ),
    *(
        Template(spdx_id, category, f"Licensed under {name}", keywords)
        for spdx_id, category, name, keywords in _LICENSE_NAMES
    ),
    *(
        Template(
            spdx_id, category, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}"
        )
        for spdx_id, category in _CATEGORY_BY_LICENSE.items()
    ),
    *(
        Template(spdx_id, category, operand, operand, follows=True)
        for spdx_id, category in _CATEGORY_BY_LICENSE.items()
        for operand in (f"OR {spdx_id}", f"AND {spdx_id}")
    ),
    *(
        Template(spdx_id, _CATEGORY_BY_LICENSE[spdx_id], field, field, is_field=True)
        for field, spdx_id in _LICENSE_FIELDS.items()
    ),
    *(Template(*full_text) for full_text in _FULL_TEXTS),
    Template(
        "LicenseRef-All-Rights-Reserved", PROPRIETARY, "All rights reserved", "reserved"
    ),
)
