"""Licence templates and the synthetic labelled paragraphs generated from them."""

import random
from typing import NamedTuple

UNKNOWN = "unknown"


class Template(NamedTuple):
    family: str
    text: str


# Common short notices for each licence family, plus the opening words of its published text.
_TEMPLATE_TEXTS_BY_FAMILY = {
    "mit": (
        "under the MIT License",
        "under the terms of the MIT license",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    "apache": (
        "under the Apache License",
        "Apache License, Version 2.0",
        "under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "under the BSD License",
        "the BSD 3-Clause License",
        "governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    "gpl": (
        "under the GNU General Public License",
        "under the GNU GPL",
        "SPDX-License-Identifier: GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation",
    ),
    "lgpl": (
        "under the GNU Lesser General Public License",
        "under the GNU LGPL",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation",
    ),
    "agpl": (
        "under the GNU Affero General Public License",
        "under the GNU AGPL",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation",
    ),
    "mpl": (
        "under the Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "cc-by": (
        "under CC BY 4.0",
        "under a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "under CC BY-SA 4.0",
        "under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by-nd": (
        "under CC BY-ND 4.0",
        "under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-nc": (
        "under CC BY-NC 4.0",
        "under CC BY-NC-SA 4.0",
        "under CC BY-NC-ND 4.0",
        "under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "public-domain": (
        "under CC0 1.0 Universal",
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
}
TEMPLATES = tuple(
    Template(family, text)
    for family, texts in _TEMPLATE_TEXTS_BY_FAMILY.items()
    for text in texts
)

# Synthetic sentences that use licence vocabulary without granting a known licence.
_HARD_NEGATIVES = (
    "The driver lost a license for a year under the new rules",
    "The general public is welcome, free of charge",
    "All seats are reserved and all rights of way are marked",
    "Our founder studied at MIT and writes software",
    "The Apache server was updated to version 2.0",
    "A gnu is a lesser known antelope",
    "Permission to use the commons was granted by the council",
    "The source of this form is subject to change without notice",
    "The domain was released to the public in version 4.0",
    "A creative person needs no attribution",
    "Released under the Zlib License",
    "Licensed under the Eclipse Public License, Version 2.0",
    "This work is licensed under the terms of the Artistic License",
    "SPDX-License-Identifier: Zlib",
    "The foundation published a copy of the documentation",
)
_PREFIXES = (
    "",
    "Licensed",
    "Released",
    "Distributed",
    "This work is licensed",
    "Available",
    "Copyright 2020.",
)
_FILLER_WORDS = (
    "the of and to a in is that it for on with as at by was this from are be or we you our new more time people "
    "year work page site use see file project text version public free all may not any"
).split()


def generate_labelled_paragraphs(
    per_template: int = 30, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate (text, family) examples by augmenting each template, plus negatives labelled as unknown."""
    rng = random.Random(seed)

    def sample_filler() -> list[str]:
        return rng.choices(_FILLER_WORDS, k=rng.choice((0, 0, 3, 12, 30)))

    def augment(text: str) -> str:
        words = text.split()
        if len(words) > 12:
            del words[rng.randrange(4)]
        return " ".join(
            [*sample_filler(), rng.choice(_PREFIXES), *words, *sample_filler()]
        )

    all_templates = [
        *TEMPLATES,
        *(Template(UNKNOWN, text) for text in (*_HARD_NEGATIVES, *[""] * 10)),
    ]
    paragraphs = [
        (augment(text), family)
        for family, text in all_templates
        for _ in range(per_template)
    ]
    # An open licence still applies when it follows "All rights reserved" boilerplate.
    templates_to_prefix = [
        template for template in TEMPLATES for _ in range(per_template // 10)
    ]
    return paragraphs + [
        (f"All rights reserved. {augment(text)}", family)
        for family, text in templates_to_prefix
    ]
