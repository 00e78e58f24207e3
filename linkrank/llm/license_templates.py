"""Default licence name and notice templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text pattern that identifies the licence ``label``.

    A notice template allows fuzzy matches, provided all of its ``key_phrases`` appear verbatim.
    A template without key phrases is a licence name and must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    @property
    def is_name(self) -> bool:
        """Whether the template matches only a mention of the licence name, not a notice."""
        return not self.key_phrases


NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)


def _build_gnu_notices(
    label: str, name: str, version: str
) -> tuple[LicenseTemplate, ...]:
    key_phrases = (f"GNU {name} Public License", f"version {version}")
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} Public License as published by the Free Software Foundation, either "
        f"version {version} of the License"
    )
    short_notice = f"licensed under the GNU {name} Public License, version {version}"
    return LicenseTemplate(label, header, key_phrases), LicenseTemplate(
        label, short_notice, key_phrases
    )


# Creative Commons licence abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Grant clauses and standard notices of common licences.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "mit", "released under the MIT License", ("under the MIT License",)
    ),
    LicenseTemplate(
        "mit", "licensed under the MIT License", ("under the MIT License",)
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    *_build_gnu_notices("gpl-2.0", "General", "2"),
    *_build_gnu_notices("gpl-3.0", "General", "3"),
    *_build_gnu_notices("lgpl-2.1", "Lesser General", "2.1"),
    *_build_gnu_notices("lgpl-3.0", "Lesser General", "3"),
    *_build_gnu_notices("agpl-3.0", "Affero General", "3"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *(
        LicenseTemplate(f"cc-{short_name.lower()}-{version}", f"under {name}", (name,))
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for name in (
            f"CC {short_name} {version}",
            f"Creative Commons {full_name} {version}",
        )
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("all rights reserved",)
    ),
)

# SPDX identifiers of common licences, as used in source file headers.
_SPDX_IDENTIFIERS = """
    AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 EPL-1.0 EPL-2.0 GPL-2.0 GPL-3.0
    ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 Unlicense Zlib""".split()


def _build_spdx_template(identifier: str) -> LicenseTemplate:
    tag = f"SPDX-License-Identifier: {identifier}"
    return LicenseTemplate(identifier.lower(), tag, (tag,))


SPDX_TEMPLATES = tuple(
    map(
        _build_spdx_template,
        _SPDX_IDENTIFIERS
        + [f"CC-{short_name}-4.0" for short_name in _CREATIVE_COMMONS],
    )
)
"""SPDX tag templates. Only the first licence matches in an expression like ``MIT OR Apache-2.0``."""

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES + SPDX_TEMPLATES
