"""Catalogue of known licence sentences and the rules that map sentence sequences to licences."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


@dataclass(frozen=True)
class Rule:
    """Matches a licence when ``sentences`` occur in order, with at most ``max_gap`` others between each pair.

    The rule does not match if a sentence in ``unless_then`` follows within the same gap, or if the text contains
    any sentence in ``unless_anywhere``.
    """

    license_id: str
    sentences: Sequence[str]
    max_gap: int = 2
    unless_then: Sequence[str] = ()
    unless_anywhere: Sequence[str] = ()


@dataclass(frozen=True)
class Catalogue:
    """Text variants for each sentence ID, matching rules, and the category of each licence."""

    sentences: Mapping[str, Sequence[str]]
    rules: Sequence[Rule]
    categories: Mapping[str, str]

    def __post_init__(self):
        for rule in self.rules:
            if unknown := set(rule.sentences) - set(self.sentences):
                raise ValueError(
                    f"a rule for {rule.license_id} has unknown sentences: {sorted(unknown)}"
                )
            if self.categories.get(rule.license_id) not in CATEGORIES:
                raise ValueError(
                    f"{rule.license_id} needs one of the categories {CATEGORIES}"
                )


# Sentences taken from published licence texts and standard file headers.
_CLAUSES = {
    "mit_grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    "mit_condition": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "isc_grant": tuple(
        f"Permission to use, copy, modify, {conjunction} distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        for conjunction in ("and", "and/or")
    ),
    "bsd_grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "bsd_source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "bsd_binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    "bsd_endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    "apache_grant": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        'The ASF licenses this file to you under the Apache License, Version 2.0 (the "License"); you may not use '
        "this file except in compliance with the License.",
    ),
    "apache_copy": (
        "You may obtain a copy of the License at",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
    ),
    "gnu_no_warranty": tuple(
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
        for work in ("program", "library")
    ),
    "mpl_grant": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "mpl_1.1_grant": (
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may '
        "not use this file except in compliance with the License.",
    ),
    "apache_title": (
        "Apache License Version 2.0, January 2004",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "apache_terms": ("TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",),
    "artistic_title": ('The "Artistic License"',),
    "cc_legal_code": ("Creative Commons Legal Code",),
    "cc0_title": ("CC0 1.0 Universal",),
    "mpl_1.1_title": ("Mozilla Public License Version 1.1",),
    "definitions": ("Definitions", "Additional Definitions"),
    "preamble": ("Preamble",),
    "gnu_verbatim": (
        "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is "
        "not allowed.",
    ),
    "unlicense_release": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "rights_reserved": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
}

_CLAUSE_RULES = (
    Rule("MIT", ("mit_grant", "mit_condition")),
    Rule("ISC", ("isc_grant",)),
    Rule("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement")),
    Rule(
        "BSD-2-Clause",
        ("bsd_grant", "bsd_source", "bsd_binary"),
        unless_then=("bsd_endorsement",),
    ),
    Rule("Apache-2.0", ("apache_grant", "apache_copy")),
    Rule("MPL-2.0", ("mpl_grant",)),
    Rule("Unlicense", ("unlicense_release",)),
    Rule("Apache-2.0", ("apache_title", "apache_terms")),
    Rule("Artistic-1.0-Perl", ("artistic_title", "preamble")),
    Rule("CC0-1.0", ("cc_legal_code", "cc0_title")),
    Rule("MPL-1.1", ("mpl_1.1_title", "definitions")),
    Rule("MPL-1.1", ("mpl_1.1_grant",)),
)

# Headings of the full GNU licence texts.
_GNU_HEADINGS = {
    "GPL-1.0": "General Public License Version 1, February 1989",
    "GPL-2.0": "General Public License Version 2, June 1991",
    "GPL-3.0": "General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "Library General Public License Version 2, June 1991",
    "LGPL-2.1": "Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "Free Documentation License Version 1.3, 3 November 2008",
}

_GNU_LICENSES = (
    ("GPL", "General Public License", "2.0"),
    ("GPL", "General Public License", "3.0"),
    ("LGPL", "Lesser General Public License", "2.1"),
    ("LGPL", "Lesser General Public License", "3.0"),
    ("AGPL", "Affero General Public License", "3.0"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)


def _license_names() -> dict[str, tuple[str, ...]]:
    """Map each SPDX identifier to its category followed by the aliases a licence notice may use."""
    names = {
        "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
        "Unlicense": ("public_domain",),
        "MIT": ("permissive",),
        "ISC": ("permissive",),
        "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
        "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
        "Apache-2.0": ("permissive", "Apache License 2.0"),
        "Artistic-1.0-Perl": ("copyleft",),
        "MPL-1.1": ("copyleft", "Mozilla Public License 1.1"),
        "MPL-2.0": ("copyleft", "Mozilla Public License 2.0"),
    }
    for code, title, version in _GNU_LICENSES:
        aliases = (
            f"{code} {version}",
            f"GNU {code} {version}",
            f"GNU {title} {version}",
        )
        names[f"{code}-{version}-only"] = ("copyleft", *aliases)
        names[f"{code}-{version}-or-later"] = (
            "copyleft",
            *(f"{alias} or later" for alias in aliases),
        )
    for code, title, category in _CREATIVE_COMMONS:
        for version, edition in (("3.0", "Unported"), ("4.0", "International")):
            full_name = f"Creative Commons {title} {version}"
            names[f"CC-{code}-{version}"] = (
                category,
                full_name,
                f"{full_name} {edition}",
            )
    return names


def _build_standard_catalogue() -> Catalogue:
    sentences = dict(_CLAUSES)
    rules = list(_CLAUSE_RULES)
    categories = {ALL_RIGHTS_RESERVED: "proprietary"}
    for code, title, version in _GNU_LICENSES:
        grant_id = f"{code.lower()}_{version}_grant"
        sentences[grant_id] = tuple(
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{title} as published by the Free Software Foundation, either version {version} of the License, or "
            "(at your option) any later version."
            for work in ("program", "library")
        )
        rules.append(Rule(f"{code}-{version}-or-later", (grant_id, "gnu_no_warranty")))
    for name, heading in _GNU_HEADINGS.items():
        prefix = name.lower().replace("-", "_")
        sentences[f"{prefix}_title"] = (f"GNU {heading}",)
        for opening in (
            "gnu_verbatim",
            "definitions" if name == "LGPL-3.0" else "preamble",
        ):
            rules.append(
                Rule(
                    f"{name}-only",
                    (f"{prefix}_title", opening),
                    15,
                    unless_anywhere=(f"{prefix}_grant",),
                )
            )
        categories[f"{name}-only"] = "copyleft"
    for license_id, (category, *names) in _license_names().items():
        notice_id, endings = f"{license_id.lower()}_notice", (".", " License.")
        sentences[notice_id] = tuple(
            f"Licensed under {name}{end}"
            for name in (license_id, *names)
            for end in endings
        )
        rules.append(Rule(license_id, (notice_id,)))
        categories[license_id] = category
    # Ignore "All rights reserved" when a grant follows it, or in a full licence text or notice template.
    grant_ids = sorted({rule.sentences[0] for rule in rules})
    marker_ids = [
        *(name for name in sentences if name.endswith("_title")),
        "mpl_1.1_grant",
    ]
    rules.append(
        Rule(
            ALL_RIGHTS_RESERVED,
            ("rights_reserved",),
            unless_then=grant_ids,
            unless_anywhere=marker_ids,
        )
    )
    return Catalogue(sentences, rules, categories)


CATALOGUE = _build_standard_catalogue()
