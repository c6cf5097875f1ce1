"""Built-in licence templates, named by their SPDX identifiers.

The ``texts`` directory contains the full text of short licences and the standard header of long ones.
"""

from importlib import resources
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Aliases for each licence, as they appear after "licensed under" in one-line notices.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "BSL 1.0"),
    "CC0-1.0": ("CC0", "Creative Commons Zero"),
    "EPL-1.0": ("Eclipse Public License 1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "EPL 2.0"),
    "ISC": ("ISC License", "ISC"),
    "MIT": ("MIT License", "MIT"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License", "zlib"),
}
GNU_PROGRAM_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)
GNU_DOCUMENT_HEADER = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the {name}, Version "
    "{version} or any later version published by the Free Software Foundation"
)
# The GNU licences with their versions and standard headers.
GNU_LICENCES = (
    ("AGPL", "GNU Affero General Public License", ("3",), GNU_PROGRAM_HEADER),
    (
        "GFDL",
        "GNU Free Documentation License",
        ("1.1", "1.2", "1.3"),
        GNU_DOCUMENT_HEADER,
    ),
    ("GPL", "GNU General Public License", ("1", "2", "3"), GNU_PROGRAM_HEADER),
    ("LGPL", "GNU Library General Public License", ("2",), GNU_PROGRAM_HEADER),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3"), GNU_PROGRAM_HEADER),
)
# The Creative Commons licences and their versions.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


class LicenceTemplate(NamedTuple):
    """One variant of a licence's text, or of a notice that refers to it."""

    licence: str
    text: str


def get_builtin_templates() -> list[LicenceTemplate]:
    """Return templates for the texts, headers and one-line notices of common software and content licences."""
    files = sorted(
        (resources.files(__package__) / "texts").iterdir(), key=lambda file: file.name
    )
    templates = [
        LicenceTemplate(
            file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        )
        for file in files
    ]
    aliases = dict(NAMES)
    for abbrev, name, versions, header in GNU_LICENCES:
        unversioned_id = f"LicenseRef-{abbrev}-Unversioned"
        aliases[unversioned_id] = (
            name,
            *aliases.get(unversioned_id, (f"GNU {abbrev}", abbrev)),
        )
        for version in versions:
            licence = f"{abbrev}-{float(version)}"
            aliases[licence] = (
                f"{name} {version}",
                f"GNU {abbrev} {version}",
                f"{abbrev} {version}",
                f"{abbrev}v{version}",
            )
            templates.append(
                LicenceTemplate(licence, header.format(name=name, version=version))
            )
    for abbrev, name in CREATIVE_COMMONS.items():
        aliases[f"LicenseRef-CC-{abbrev}-Unversioned"] = (
            f"CC {abbrev}",
            f"Creative Commons {name}",
        )
        for version in CREATIVE_COMMONS_VERSIONS:
            aliases[f"CC-{abbrev}-{version}"] = (
                f"CC {abbrev} {version}",
                f"Creative Commons {name} {version}",
            )
    templates += [
        LicenceTemplate(licence, f"Licensed under {name}")
        for licence in aliases
        for name in aliases[licence]
    ]
    return [*templates, LicenceTemplate(ALL_RIGHTS_RESERVED, "All rights reserved")]
