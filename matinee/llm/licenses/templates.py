"""Default templates for the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A reference ``text`` that identifies the license ``label``.

    A name must match word for word, and every occurrence is reported. Any other template is a notice: it matches
    fuzzily as long as its ``key_words`` are present, and is dropped if an overlapping notice matches better.
    """

    label: str
    text: str
    key_words: str = ""
    is_name: bool = False


NAMES = (
    Template("mit", "MIT License", is_name=True),
    Template("apache", "Apache License", is_name=True),
    Template("gpl", "General Public License", is_name=True),
)

_GNU_TITLES = {
    "gpl": "GNU General",
    "lgpl": "GNU Lesser General",
    "agpl": "GNU Affero General",
}
_GNU_NOTICES = (
    "This work is licensed under the {} Public License, version 3.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version.",
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard notices and grant clauses of common licenses.
NOTICES = (
    Template("mit", "Released under the MIT License.", "MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    Template("apache", "Licensed under the Apache License, Version 2.0.", "Apache"),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    Template("cc0", "CC0 1.0 Universal", "CC0"),
    Template("all-rights-reserved", "All rights reserved."),
    *(
        Template(label, text.format(title), title)
        for label, title in _GNU_TITLES.items()
        for text in _GNU_NOTICES
    ),
    *(
        Template(f"cc-{terms.lower()}", f"CC {terms} 4.0", f"CC {terms}")
        for terms in _CREATIVE_COMMONS_TERMS
    ),
    *(
        Template(
            f"cc-{terms.lower()}",
            f"licensed under a Creative Commons {title} 4.0 International License",
            title,
        )
        for terms, title in _CREATIVE_COMMONS_TERMS.items()
    ),
)

TEMPLATES = NAMES + NOTICES
