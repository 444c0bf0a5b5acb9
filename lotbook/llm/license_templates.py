"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text template for the license ``label``. Required phrases, in braces, must fully match."""

    label: str
    wording: str

    @property
    def name(self) -> str:
        """The template text with the braces removed."""
        return self.wording.replace("{", "").replace("}", "")


# Unversioned names of the three most common license families.
FAMILY_NAMES = (
    Template("mit", "{MIT License}"),
    Template("apache", "{Apache License}"),
    Template("gpl", "{General Public License}"),
)

# Excerpts from published license texts and standard notices, plus common short forms.
NOTICES = (
    Template("agpl", "GNU {Affero General Public License}"),
    Template("all-rights-reserved", "{All rights reserved}"),
    Template("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    Template("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    Template("boost", "Distributed under the {Boost Software License}, Version 1.0"),
    Template(
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification,"
        " are permitted provided that the following conditions are met",
    ),
    Template("bsd", "{SPDX-License-Identifier: BSD}"),
    Template("cc-by", "{CC BY 3.0}"),
    Template("cc-by", "{CC BY 4.0}"),
    Template("cc-by", "{Creative Commons Attribution 4.0} International"),
    Template("cc-by-nc", "{CC BY-NC}"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc0", "{CC0 1.0}"),
    Template("epl", "available under the terms of the {Eclipse Public License}"),
    Template("gpl-2.0", "GNU {General Public License, version 2}"),
    Template(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation;"
        " either {version 2} of the License",
    ),
    Template("gpl-2.0", "{SPDX-License-Identifier: GPL-2.0}"),
    Template("gpl-3.0", "GNU {General Public License, version 3}"),
    Template(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation,"
        " either {version 3} of the License",
    ),
    Template("gpl-3.0", "{SPDX-License-Identifier: GPL-3.0}"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or {distribute this software} for any purpose"
        " {with or without fee} is hereby granted",
    ),
    Template("lgpl", "GNU {Lesser General Public License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy"
        " of this software and associated documentation files",
    ),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template("mpl", "subject to the terms of the {Mozilla Public License}"),
    Template(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
)

TEMPLATES = FAMILY_NAMES + NOTICES
