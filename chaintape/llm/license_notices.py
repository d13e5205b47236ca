"""One-line notices, standard headers, excerpts and SPDX tags of common licences, by identifier.

Headers and excerpts omit project-specific placeholders, such as the project name.
"""

_GNU_NOTICE_TEMPLATE = (
    "This work is licensed under the GNU {} Public License, version {}."
)
_GNU_HEADERS = [
    "under the terms of the GNU {} Public License as published by the Free Software Foundation; "
    "either version {}",
    "under the terms of the GNU {} Public License version {} as published by the Free Software "
    "Foundation",
]
# GPL-1.0 and LGPL-2.0 need their own templates to avoid being misclassified as GPL-2.0.
_GNU_VERSIONS = [
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("GPL-1.0", "General", "1", "February 1989"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.0", "Lesser General", "2", "June 1991"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
_BSD_THIRD_CLAUSES = [
    "3. Neither the name of",
    "Neither the name of",
    "3. The name of the",
    "The names of",
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_SHORT_NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("GPL-2.0", _GNU_NOTICE_TEMPLATE.format("General", 2)),
    ("GPL-3.0", _GNU_NOTICE_TEMPLATE.format("General", 3)),
    ("LGPL-2.1", _GNU_NOTICE_TEMPLATE.format("Lesser General", 2.1)),
    ("LGPL-3.0", _GNU_NOTICE_TEMPLATE.format("Lesser General", 3)),
    ("AGPL-3.0", _GNU_NOTICE_TEMPLATE.format("Affero General", 3)),
    *(
        (f"CC-{terms}-4.0", f"Licensed under CC {terms} 4.0.")
        for terms in _CREATIVE_COMMONS
    ),
    *(
        (f"CC-{terms}-4.0", f"Creative Commons {name} 4.0 International License")
        for terms, name in _CREATIVE_COMMONS.items()
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

# The Apache, MPL and CC BY family headers start with one of the short notices above.
_HEADERS = [
    *(
        (license_id, header.format(variant, version))
        for license_id, variant, version, _ in _GNU_VERSIONS
        for header in _GNU_HEADERS
    ),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    (
        "CC0-1.0",
        "dedicated all copyright and related and neighboring rights to this software to the public "
        "domain worldwide.",
    ),
]

_TITLES = [
    *(
        (license_id, f"GNU {variant} Public License Version {version}, {date}")
        for license_id, variant, version, date in _GNU_VERSIONS
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    # Omit the ".0", or any other "Public License Version 2.0" would match 80% of this title.
    ("MPL-2.0", "Mozilla Public License Version 2"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
]

_EXCERPTS = [
    (
        "Apache-2.0",
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as '
        "defined by Sections 1 through 9 of this document.",
    ),
    # The BSD licences share their first two clauses, so match on the text that follows them.
    (
        "BSD-2-Clause",
        "documentation and/or other materials provided with the distribution. THIS SOFTWARE IS "
        "PROVIDED",
    ),
    *(
        ("BSD-3-Clause", f"materials provided with the distribution. {clause_prefix}")
        for clause_prefix in _BSD_THIRD_CLAUSES
    ),
    (
        "MPL-2.0",
        '"Covered Software" means Source Code Form to which the initial Contributor has attached '
        "the notice in Exhibit A",
    ),
    (
        "GPL-1.0",
        "The General Public License applies to the Free Software Foundation's software and to any "
        "other program whose authors commit to using it.",
    ),
    (
        "GPL-2.0",
        "This General Public License applies to most of the Free Software Foundation's software "
        "and to any other program whose authors commit to using it.",
    ),
    (
        "GPL-3.0",
        "The GNU General Public License is a free, copyleft license for software and other kinds "
        "of works.",
    ),
    (
        "LGPL-2.0",
        "This license, the Library General Public License, applies to some specially designated "
        "Free Software Foundation software, and to any other libraries whose authors decide to use "
        "it.",
    ),
    (
        "LGPL-2.1",
        "This license, the Lesser General Public License, applies to some specially designated "
        "software packages--typically libraries--of the Free Software Foundation and other authors "
        "who decide to use it.",
    ),
    (
        "LGPL-3.0",
        "incorporates the terms and conditions of version 3 of the GNU General Public License, "
        "supplemented by the additional permissions listed below.",
    ),
    (
        "AGPL-3.0",
        "The GNU Affero General Public License is a free, copyleft license for software and other "
        "kinds of works, specifically designed to ensure cooperation with the community in the "
        "case of network server software.",
    ),
    *(
        (
            f"CC-{terms}-4.0",
            "You accept and agree to be bound by the terms and conditions of this Creative Commons "
            f"{name} 4.0 International Public License",
        )
        for terms, name in _CREATIVE_COMMONS.items()
    ),
    (
        "CC0-1.0",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, "
        "abandons, and surrenders all of Affirmer's Copyright and Related Rights",
    ),
    (
        "Unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
        "either in source code form or as a compiled binary",
    ),
]

_TEXT_TEMPLATES = [*_SHORT_NOTICES, *_HEADERS, *_TITLES, *_EXCERPTS]
_SPDX_TAGS = [
    (license_id, f"SPDX-License-Identifier: {license_id}")
    for license_id in dict(_TEXT_TEMPLATES)
    if not license_id.startswith("LicenseRef-")
]

NOTICES = [*_TEXT_TEMPLATES, *_SPDX_TAGS]
