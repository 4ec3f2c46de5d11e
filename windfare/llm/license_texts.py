"""Standard license text and notice templates, keyed by SPDX identifier, and the keywords used to detect them.

In a template, ``<...>`` is a placeholder for a name, year or address, and ``[[...]]`` marks optional text.
"""

from __future__ import annotations

from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# A match on this template resolves to the SPDX expression that follows the tag.
SPDX_TAG = "SPDX-License-Identifier"

LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liab",
    "software",
    "domain",
)

_UNDER_TERMS_PHRASE = "under [[the terms of]] the"
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_GNU_FAMILIES = {"AGPL": "Affero General", "GPL": "General", "LGPL": "Lesser General"}
_APACHE_HEADER = (
    'under the Apache License, Version 2.0 (the "License"); you may not use <this file> except in compliance with '
    "the License."
)


def _build_creative_commons_notices(terms: str, version: str) -> tuple[str, str]:
    expanded_terms = "-".join(
        _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
    )
    jurisdiction = "International" if version == "4.0" else "Unported"
    return (
        f"Licensed under CC {terms} {version}.",
        f"Licensed under a Creative Commons {expanded_terms} {version} [[{jurisdiction}]] License.",
    )


def _build_gnu_notices(family: str, version: str) -> dict[str, tuple[str, ...]]:
    title = f"GNU {_GNU_FAMILIES[family]} Public License"
    short_version = version.removesuffix(".0")
    short_notices = (
        f"Licensed {_UNDER_TERMS_PHRASE} {title}, version {short_version}",
        f"Licensed {_UNDER_TERMS_PHRASE} [[GNU]] {family} v{short_version}",
    )
    header = f"You can redistribute it and/or modify it under the terms of the {title}"
    publisher_clause = "as published by the Free Software Foundation"
    return {
        f"{family}-{version}-only": (
            *(f"{notice}[[ only]]." for notice in short_notices),
            f"{header} version {short_version} {publisher_clause}.",
            f"{header} {publisher_clause}, version {short_version}[[ of the License]].",
        ),
        f"{family}-{version}-or-later": (
            *(
                f"{notice} or [[(at your option)]] [[any]] later."
                for notice in short_notices
            ),
            f"{short_notices[-1]}+.",
            f"{header} {publisher_clause}, either version {short_version} [[of the License,]] or (at your option) any later version.",
        ),
    }


NOTICES = {
    "Apache-2.0": (
        f"Licensed {_UNDER_TERMS_PHRASE} Apache License, Version 2.0.",
        f"Licensed {_UNDER_TERMS_PHRASE} Apache 2.0[[ License]].",
        f"Licensed {_APACHE_HEADER}",
        f"Licenses this file to you {_APACHE_HEADER}",
    ),
    **{
        f"BSD-{n}-Clause": (
            f"Released {_UNDER_TERMS_PHRASE} BSD {n}-Clause License.",
            f"Released {_UNDER_TERMS_PHRASE} {n}-Clause BSD License.",
        )
        for n in (2, 3)
    },
    "BSL-1.0": (
        f"Distributed {_UNDER_TERMS_PHRASE} Boost Software License, Version 1.0.",
    ),
    **{
        f"CC-{terms}-{version}": _build_creative_commons_notices(terms, version)
        for terms in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
        for version in ("3.0", "4.0")
    },
    "CC0-1.0": ("Licensed under CC0 1.0[[ Universal]].",),
    "EPL-2.0": (f"Available {_UNDER_TERMS_PHRASE} Eclipse Public License 2.0.",),
    **_build_gnu_notices("AGPL", "3.0"),
    **_build_gnu_notices("GPL", "2.0"),
    **_build_gnu_notices("GPL", "3.0"),
    **_build_gnu_notices("LGPL", "2.1"),
    **_build_gnu_notices("LGPL", "3.0"),
    "ISC": (f"Released {_UNDER_TERMS_PHRASE} ISC License.",),
    "MIT": (f"Released {_UNDER_TERMS_PHRASE} MIT License.",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        f"Licensed {_UNDER_TERMS_PHRASE} Mozilla Public License 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
    SPDX_TAG: (SPDX_TAG,),
}


def load_standard_templates() -> dict[str, tuple[str, ...]]:
    """Return each license's notice templates, followed by its full text if one is bundled with the library."""
    paths = files(__package__).joinpath("full_licenses").iterdir()
    full_texts = {
        path.name.removesuffix(".txt"): (path.read_text("utf-8"),) for path in paths
    }
    return {
        license_id: NOTICES.get(license_id, ()) + full_texts.get(license_id, ())
        for license_id in sorted(NOTICES | full_texts)
    }
