"""Templates for licence detection: licence names and standard notices in their official wording.

Square brackets mark the key phrases that must match exactly.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """A ``text`` pattern that identifies the licence ``label``."""

    label: str
    text: str


# The most common licences are also matched by name alone.
NAME_TEMPLATES = (
    Template("mit", "[MIT License]"),
    Template("apache", "[Apache License]"),
    Template("gpl", "[General Public License]"),
)

NOTICE_TEMPLATES = (
    Template("mit", "released [under the MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    Template("apache", "Licensed under the [Apache License], Version 2.0"),
    Template("gpl", "licensed under the [GNU General Public License], version"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "[GNU General Public License] as published by the Free Software Foundation",
    ),
    Template("lgpl", "GNU [Lesser General Public License]"),
    Template("lgpl", "GNU [Library General Public License]"),
    Template("agpl", "GNU [Affero General Public License]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. 2.0",
    ),
    Template("epl", "made available under the terms of the [Eclipse Public License]"),
    Template("boost", "Distributed under the [Boost Software License], Version 1.0"),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to [alter it and redistribute it freely]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("cc-by", "[CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International License"),
    Template("cc-by-sa", "[CC BY-SA] 4.0"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nc", "[CC BY-NC] 4.0"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-nc-sa", "[CC BY-NC-SA] 4.0"),
    Template("cc-by-nc-sa", "[Creative Commons Attribution-NonCommercial-ShareAlike]"),
    Template("cc-by-nc-nd", "[CC BY-NC-ND] 4.0"),
    Template(
        "cc-by-nc-nd", "[Creative Commons Attribution-NonCommercial-NoDerivatives]"
    ),
    Template("cc-by-nd", "[CC BY-ND] 4.0"),
    Template("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    Template("all-rights-reserved", "[All rights reserved]"),
    *(
        Template(name.lower(), f"[SPDX-License-Identifier: {name}]")
        for name in (
            "MIT",
            "Apache",
            "GPL",
            "LGPL",
            "AGPL",
            "BSD",
            "ISC",
            "MPL",
            "EPL",
            "Zlib",
            "Unlicense",
            "CC0",
        )
    ),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
