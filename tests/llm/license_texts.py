"""Excerpts from source file headers and license texts, paired with their SPDX identifiers."""

_BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES"""

_THIRD_CLAUSE = """3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""

EXCERPTS = [
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format(_THIRD_CLAUSE)),
    (
        "GPL-2.0",
        """ * This program is free software; you can redistribute it and/or modify
        * it under the terms of the GNU General Public License as published by
        * the Free Software Foundation; either version 2 of the License, or
        * (at your option) any later version.""",
    ),
    (
        "GPL-2.0",
        """This program is free software; you can redistribute it and/or modify
        it under the terms of the GNU General Public License version 2 as
        published by the Free Software Foundation.""",
    ),
    (
        "GPL-2.0",
        """to make sure the software is free for all its users.  This
        General Public License applies to most of the Free Software
        Foundation's software and to any other program whose authors commit to
        using it.  (Some other Free Software Foundation software is covered by
        the GNU Lesser General Public License instead.)""",
    ),
    (
        "GPL-3.0",
        """# This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by
        # the Free Software Foundation, either version 3 of the License, or
        # (at your option) any later version.""",
    ),
    (
        "GPL-3.0",
        """Preamble
        The GNU General Public License is a free, copyleft license for
        software and other kinds of works.""",
    ),
    (
        "LGPL-2.0",
        """This library is free software; you can redistribute it and/or
        modify it under the terms of the GNU Library General Public
        License as published by the Free Software Foundation; either
        version 2 of the License, or (at your option) any later version.""",
    ),
    (
        "LGPL-2.1",
        """This library is free software; you can redistribute it and/or
        modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version.""",
    ),
    (
        "LGPL-2.1",
        """GNU LESSER GENERAL PUBLIC LICENSE
        Version 2.1, February 1999
        Copyright (C) 1991, 1999 Free Software Foundation, Inc.""",
    ),
    (
        "LGPL-3.0",
        """This version of the GNU Lesser General Public License incorporates
        the terms and conditions of version 3 of the GNU General Public
        License, supplemented by the additional permissions listed below.""",
    ),
    (
        "AGPL-3.0",
        """This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU Affero General Public License as published by
        the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ),
    (
        "Apache-2.0",
        """1. Definitions.
        "License" shall mean the terms and conditions for use, reproduction,
        and distribution as defined by Sections 1 through 9 of this document.""",
    ),
    (
        "MPL-2.0",
        """1.4. "Covered Software"
        means Source Code Form to which the initial Contributor has attached
        the notice in Exhibit A, the Executable Form of such Source Code Form""",
    ),
    (
        "CC-BY-SA-4.0",
        """By exercising the Licensed Rights (defined below), You accept and agree
        to be bound by the terms and conditions of this Creative Commons
        Attribution-ShareAlike 4.0 International Public License ("Public License").""",
    ),
    (
        "CC0-1.0",
        """2. Waiver. To the greatest extent permitted by, but not in contravention
        of, applicable law, Affirmer hereby overtly, fully, permanently,
        irrevocably and unconditionally waives, abandons, and surrenders all of
        Affirmer's Copyright and Related Rights and associated claims and causes of action""",
    ),
    (
        "Unlicense",
        """Anyone is free to copy, modify, publish, use, compile, sell, or
        distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
]

# Negative examples from the Artistic License and MPL-2.0 that resemble or mention other licenses.
NEAR_MISSES = [
    """9. The name of the Copyright Holder may not be used to endorse or promote
    products derived from this software without specific prior written permission.
    10. THIS PACKAGE IS PROVIDED "AS IS" AND WITHOUT ANY EXPRESS OR IMPLIED WARRANTIES""",
    """means either the GNU General Public License, Version 2.0, the GNU
    Lesser General Public License, Version 2.1, the GNU Affero General
    Public License, Version 3.0, or any later versions of those licenses.""",
]
