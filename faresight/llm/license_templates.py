"""Default templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a licence. A match must include all its distinguishing ``key_words``."""

    license: str
    family: str
    key_words: str
    text: str


# The published texts and standard headers of common licences, by SPDX identifier.
_TEXT_TEMPLATES = (
    LicenseTemplate(
        "MIT",
        "permissive",
        "sublicense",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        "binary",
        _BSD := """Redistribution and use in source and binary forms, with or without modification,
        are permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.""",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "endorse",
        f"""{_BSD} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior
        written permission.""",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "fee",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "Mozilla",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Short licence names used in one-line notices.
_NAME_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", "MIT", "MIT License"),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Apache 2", "Apache License, Version 2.0"
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", "BSD 2", "BSD 2-Clause"),
    LicenseTemplate("BSD-3-Clause", "permissive", "BSD 3", "BSD 3-Clause"),
    LicenseTemplate(
        "MPL-2.0", "copyleft", "Mozilla 2", "Mozilla Public License, version 2.0"
    ),
    LicenseTemplate("CC0-1.0", "public_domain", "CC0", "CC0 1.0"),
    LicenseTemplate(
        "All-Rights-Reserved", "reserved", "reserved", "All rights reserved"
    ),
)

# GNU licences as (SPDX identifier, the word before "General", version).
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
_GNU_NOTICE_FORMATS = (
    "GNU {} General Public License, version {}",
    """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    General Public License as published by the Free Software Foundation, either version {} of the
    License""",
)

# Creative Commons licences as (abbreviation, full name, family).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

_BASE_TEMPLATES = (
    *_TEXT_TEMPLATES,
    *_NAME_TEMPLATES,
    *(
        LicenseTemplate(
            name,
            "copyleft",
            f"GNU {variant} {version}",
            notice.format(variant, version),
        )
        for name, variant, version in _GNU_LICENSES
        for notice in _GNU_NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(
            f"CC-{abbrev}-4.0", family, f"{issuer} {terms}", f"{issuer} {terms} 4.0"
        )
        for abbrev, full_name, family in _CREATIVE_COMMONS
        for issuer, terms in (("CC", abbrev), ("Creative Commons", full_name))
    ),
)

TEMPLATES = (
    *_BASE_TEMPLATES,
    *(
        LicenseTemplate(name, family, name, f"SPDX-License-Identifier: {name}")
        for name, family in dict(template[:2] for template in _BASE_TEMPLATES).items()
        if family != "reserved"
    ),
)
