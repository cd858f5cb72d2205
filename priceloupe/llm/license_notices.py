"""Templates for common licence notices, and synthetic training data generated from them."""

import random
import string
from collections.abc import Iterator
from itertools import dropwhile

UNKNOWN = "unknown"

# Per licence family: common short notices, the SPDX tag, and an excerpt of the public licence text.
TEMPLATES = {
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "under the Apache License",
        "under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License",
    ),
    "BSD": (
        "under the BSD License",
        "under the BSD 3-Clause License",
        "governed by a BSD-style license",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "MPL": (
        "under the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "GPL": (
        "under the GNU General Public License",
        "under the GNU GPL",
        "SPDX-License-Identifier: GPL",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "under the GNU Lesser General Public License",
        "under the GNU LGPL",
        "SPDX-License-Identifier: LGPL",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "under the GNU Affero General Public License",
        "under the GNU AGPL",
        "SPDX-License-Identifier: AGPL",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
    ),
    "CC-BY": (
        "under CC BY",
        "under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "under CC BY-SA",
        "under a Creative Commons Attribution-ShareAlike",
        "under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "under CC BY-NC",
        "under CC BY-NC-SA",
        "under CC BY-NC-ND",
        "under a Creative Commons Attribution-NonCommercial",
        "under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "under CC BY-ND",
        "under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "under CC0",
        "dedicated to the public domain",
        "released into the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission",
    ),
}

_NOTICE_PREFIXES = (
    "Licensed",
    "Released",
    "Distributed",
    "This work is licensed",
    "This program is free software;",
    "The text of this page is available",
    "Use of this source code is",
)
_VERSION_SUFFIXES = (
    "2.0",
    "4.0",
    "version 2",
    "Version 2.0",
    "version 3",
    "3.0 or any later version",
)
_COPYRIGHT_LINES = (
    "Copyright (c) 2021 The Authors.",
    "Copyright 2019. All rights reserved.",
)

# Sentences that share vocabulary with licence notices but grant none of the known licences.
_HARD_NEGATIVES = (
    "She studied at MIT and lost her driving license there.",
    "The Apache web server is running under heavy load.",
    "All seats are reserved for members.",
    "The general public has rights under the law.",
    "A gnu was resting under the tree.",
    "The bar is licensed to sell wine under the new act.",
    "Version 2.0 of this software was released in March.",
    "The House of Commons praised the creative work.",
    "Mozilla released a new version to the public.",
    "BSD is a family of operating systems.",
    "Permission is granted to park in the yard free of charge.",
    "The domain was reserved by a public body.",
    "Released under the Example Community License.",
    "Licensed under the terms of your agreement with the vendor.",
)


def generate_notice_examples(
    per_family: int = 160, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield synthetic ``(text, family)`` training examples.

    Templates are augmented with word dropout, random prefixes and suffixes, and filler text. The
    ``unknown`` class consists of hard negatives, notices for other licences, and filler text
    containing licence vocabulary in random order.
    """
    rng = random.Random(seed)
    phrases = [
        *(text for texts in TEMPLATES.values() for text in texts),
        *_NOTICE_PREFIXES,
        *_VERSION_SUFFIXES,
    ]
    license_words = " ".join(phrases).split()
    short_words = [word for word in license_words if len(word) <= 4 and word.islower()]

    def generate_filler(vocabulary: list[str], vocabulary_rate: float) -> str:
        def sample_word() -> str:
            random_word = "".join(rng.choices(string.ascii_lowercase, k=7))
            return (
                rng.choice(vocabulary)
                if rng.random() < vocabulary_rate
                else random_word
            )

        return " ".join(
            sample_word() for _ in range(rng.choice((0, 0, 0, 3, 12, 60, 150)))
        )

    def pad_with_filler(text: str) -> str:
        return f"{generate_filler(short_words, 0.5)} {text} {generate_filler(short_words, 0.5)}".strip()

    def augment_notice(notice: str, copyright_lines: tuple[str, ...]) -> str:
        copyright_line, prefix, suffix = (
            rng.choice(["", rng.choice(options)])
            for options in (copyright_lines, _NOTICE_PREFIXES, _VERSION_SUFFIXES)
        )
        return pad_with_filler(f"{copyright_line} {prefix} {notice} {suffix}")

    for family, templates in TEMPLATES.items():
        for i in range(per_family):
            words = templates[i % len(templates)].split()
            if (
                rng.random() < 0.15
                and len(title_words := list(dropwhile(str.islower, words))) > 1
            ):
                words = title_words
            elif len(words) > 4:
                words = [
                    word for word in words if not word.islower() or rng.random() > 0.05
                ]
            yield augment_notice(" ".join(words), _COPYRIGHT_LINES), family
    for _ in range(2 * per_family):
        yield pad_with_filler(rng.choice(_HARD_NEGATIVES)), UNKNOWN
        yield augment_notice(
            rng.choice(("", "", "under the Example License")), _COPYRIGHT_LINES[:1]
        ), UNKNOWN
        yield generate_filler(license_words, 0.1), UNKNOWN
