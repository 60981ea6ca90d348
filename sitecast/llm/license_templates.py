"""Default templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A labelled licence text. Key phrases are excerpts that must match word for word; the default is the full text.

    A template with `continues_list` matches only directly after an `opens_list` match or another valid continuation.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    opens_list: bool = False
    continues_list: bool = False


# Unversioned licence family names.
LICENSE_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# GNU licences as (label, name, version, release date).
_GNU_LICENSES = (
    ("gpl-1.0", "GNU General Public License", "1", "February 1989"),
    ("gpl-2.0", "GNU General Public License", "2", "June 1991"),
    ("gpl-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("lgpl-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("agpl-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)

# Creative Commons licences as (code, name).
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# SPDX identifiers of software licences, which source files often carry as a tag in place of a notice.
_SPDX_IDENTIFIERS = (
    "AGPL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0 "
    "GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 OFL-1.1 Unlicense Zlib"
).split()

# SPDX identifiers of common licence exceptions.
_SPDX_EXCEPTIONS = (
    "Classpath-exception-2.0",
    "GCC-exception-3.1",
    "Linux-syscall-note",
    "LLVM-exception",
)


def _build_gnu_notices(label: str, name: str, version: str) -> tuple[Template, ...]:
    key_phrases = (name, f"version {version}")
    standard_notice = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License"
    )
    short_notice = f"licensed under the {name}, version {version}"
    return Template(label, standard_notice, key_phrases), Template(
        label, short_notice, key_phrases
    )


def _build_creative_commons_notices(code: str, name: str) -> tuple[Template, ...]:
    label = f"cc-{code.lower()}-4.0"
    full_name = f"Creative Commons {name} 4.0"
    standard_notice = f"licensed under a {full_name} International License"
    return Template(label, standard_notice, (full_name,)), Template(
        label, f"CC {code} 4.0"
    )


# Standard notices for widely used licences, labelled with the lowercase SPDX identifier where one exists.
LICENSE_NOTICES = (
    *(
        notice
        for *gnu_license, _ in _GNU_LICENSES
        for notice in _build_gnu_notices(*gnu_license)
    ),
    *(
        notice
        for cc_license in _CREATIVE_COMMONS_LICENSES
        for notice in _build_creative_commons_notices(*cc_license)
    ),
    Template("cc0-1.0", "CC0 1.0 Universal"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("hereby granted", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    Template(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License", "1.0"),
    ),
    Template(
        "epl-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    Template(
        "gfdl-1.3",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3",
        ("GNU Free Documentation License", "1.3"),
    ),
    Template(
        "ofl-1.1",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1",
        ("Open Font License", "1.1"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely",
        ("granted to anyone", "redistribute it freely"),
    ),
    *(
        Template(name.lower(), f"SPDX-License-Identifier: {name}", opens_list=True)
        for name in _SPDX_IDENTIFIERS
    ),
    Template("all-rights-reserved", "All rights reserved"),
)

# Opening lines of full licence texts, many of which do not contain their own notice.
LICENSE_TITLES = (
    *(
        Template(label, f"{name} Version {version}, {date}")
        for label, name, version, date in _GNU_LICENSES
    ),
    Template("apache-2.0", "Apache License Version 2.0, January 2004"),
    Template(
        "artistic-1.0",
        "The Artistic License Preamble The intent of this document is to state the conditions",
    ),
    Template("artistic-2.0", "The Artistic License 2.0"),
    Template("bsl-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    Template(
        "cddl-1.0", "Common Development and Distribution License (CDDL) Version 1.0"
    ),
    Template("epl-1.0", "Eclipse Public License - v 1.0"),
    Template("epl-2.0", "Eclipse Public License - v 2.0"),
    Template("eupl-1.2", "European Union Public Licence v. 1.2"),
    Template("gfdl-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    Template("gfdl-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    Template("mpl-1.1", "Mozilla Public License Version 1.1"),
    Template("mpl-2.0", "Mozilla Public License Version 2.0"),
    Template("ofl-1.1", "SIL Open Font License Version 1.1 - 26 February 2007"),
)

# Operands after the first in a compound SPDX expression, such as `MIT OR Apache-2.0 WITH LLVM-exception`.
SPDX_OPERANDS = (
    *(
        Template(name.lower(), f"OR {name}", continues_list=True)
        for name in _SPDX_IDENTIFIERS
    ),
    *(
        Template(name.lower(), f"AND {name}", continues_list=True)
        for name in _SPDX_IDENTIFIERS
    ),
    *(
        Template(name.lower(), f"WITH {name}", continues_list=True)
        for name in _SPDX_EXCEPTIONS
    ),
)

ALL_TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES + LICENSE_TITLES + SPDX_OPERANDS
