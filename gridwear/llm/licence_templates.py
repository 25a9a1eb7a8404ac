"""Known licence families, and synthetic labelled training paragraphs generated from their text."""

import random
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

NO_LICENCE, UNKNOWN = "none", "unknown"


class LicenceFamily(NamedTuple):
    """A licence's names and aliases, and distinctive sentences from its text."""

    names: tuple[str, ...]
    sentences: tuple[str, ...] = ()


# Abbreviated and full spellings of the modifiers that can follow "Attribution".
_NON_COMMERCIAL = ("NC", "NonCommercial", "Non-Commercial")
_SHARE_ALIKE = ("SA", "ShareAlike", "Share Alike")
_NO_DERIVATIVES = (
    "ND",
    "NoDerivatives",
    "NoDerivs",
    "No Derivatives",
    "No Derivative Works",
)


def _creative_commons_names(*modifiers: Sequence[str]) -> tuple[str, ...]:
    """Return all spellings of the CC Attribution licence name with the given modifiers."""
    short_name = "-".join(["BY", *(forms[0] for forms in modifiers)])
    long_names = [
        "-".join(parts)
        for parts in product(["Attribution"], *(forms[1:] for forms in modifiers))
    ]
    prefixes = ("Creative Commons ", "CC ", "") if modifiers else ("Creative Commons ",)
    full_names = map("".join, product(prefixes, long_names))
    return (
        f"CC {short_name}",
        f"creativecommons.org/licenses/{short_name.lower()}",
        *full_names,
    )


# Names and sentences taken from the published licence texts and their standard notices.
FAMILIES = {
    "mit": LicenceFamily(
        ("MIT License", "MIT", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction.",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "apache": LicenceFamily(
        (
            "Apache License",
            "Apache Software License",
            "Apache-2.0",
            "apache.org/licenses",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            "Unless required by applicable law or agreed to in writing, software distributed under "
            'the License is distributed on an "AS IS" BASIS.',
            "See the License for the specific language governing permissions and limitations under "
            "the License.",
        ),
    ),
    "bsd": LicenceFamily(
        ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met.",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list "
            "of conditions and the following disclaimer.",
        ),
    ),
    "isc": LicenceFamily(
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted.",
        ),
    ),
    "gpl": LicenceFamily(
        ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3")
    ),
    "lgpl": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL",
            "LGPLv3",
        )
    ),
    "agpl": LicenceFamily(("GNU Affero General Public License", "AGPL", "AGPLv3")),
    "mpl": LicenceFamily(
        ("Mozilla Public License", "MPL"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at "
            "https://mozilla.org/MPL/2.0/.",
        ),
    ),
    "epl": LicenceFamily(("Eclipse Public License", "EPL")),
    "cc-by": LicenceFamily(_creative_commons_names()),
    "cc-by-sa": LicenceFamily(_creative_commons_names(_SHARE_ALIKE)),
    "cc-by-nd": LicenceFamily(_creative_commons_names(_NO_DERIVATIVES)),
    "cc-by-nc": LicenceFamily(
        _creative_commons_names(_NON_COMMERCIAL)
        + _creative_commons_names(_NON_COMMERCIAL, _SHARE_ALIKE)
        + _creative_commons_names(_NON_COMMERCIAL, _NO_DERIVATIVES)
        + _creative_commons_names(_NO_DERIVATIVES[:3:2], _NON_COMMERCIAL[:2])
    ),
    "public-domain": LicenceFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "is in the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
    "all-rights-reserved": LicenceFamily(
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced without the prior written permission "
            "of the publisher.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
}

# Licences outside the known families. These and randomly generated names train the unknown class.
_OTHER_LICENCES = LicenceFamily(
    (
        "Artistic License",
        "Boost Software License",
        "Open Font License",
        "Open Government Licence",
    ),
    (
        "You are granted a non-exclusive, non-transferable license to use this material.",
        "Use of this software is subject to the terms of the end user license agreement.",
        "This text may be copied and redistributed for personal use only.",
    ),
)
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}. See the LICENSE file for details.",
    "This work is licensed under a {} International License.",
    "This project is licensed under the {}.",
    "Text is available under the {}; additional terms may apply.",
    "This is an open access article published under the {}, which permits use and distribution.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by its stewards, or (at your option) any later version.",
    "You should have received a copy of the {} along with this program.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of the {}.",
    "Licensed under the {}; you may not use this file except in compliance with the License.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Photo by a reader, {}",
    "See the {} for more details.",
)
_VERSIONS = (
    "",
    "",
    "",
    " 4.0",
    " 3.0",
    " 2.1",
    " 1.0",
    ", version 3",
    ", Version 2.0",
    " v2",
)
# Synthetic sentences that use licence vocabulary without granting or reserving any rights.
_HARD_NEGATIVES = (
    "You need a driving license to rent a car, and a copy of your passport.",
    "The bar lost its liquor license under the new law.",
    "A licensed electrician must do this work.",
    "The nurse is licensed to practise in the state.",
    "They studied at MIT and now work in software.",
    "Wir fahren mit dem Zug und mit der Bahn.",
    "The Apache web server, version 2, was released last year.",
    "The museum is free and open to the general public.",
    "All people have the same rights under the law.",
    "All seats are reserved for members.",
    "The prisoner was released under the terms of the agreement.",
    "Please cc me by Friday with a copy of the file.",
    "The gnu is a lesser known animal of the plains.",
    "Creative writing is taught in the library and on the commons.",
    "Permission was granted to build the bridge, provided that conditions are met.",
    "The eclipse can be seen from any public park.",
    "This domain is available, and may be used for any purpose.",
    "The program is distributed to schools as part of the project.",
    "See the source code for details; the article was published without it.",
)
# Synthetic sentences that mention a licence without applying it to anything.
_DISCUSSION_TEMPLATES = (
    "The talk compared the {} with its rivals.",
    "Lawyers still argue about the history of the {}.",
    "What is the difference between the {} and a patent?",
    "Critics say that the {} is too long.",
    "The {} was written many years ago and is popular.",
)
# Keywords inserted individually into negative examples, where they have no legal meaning.
_DISTRACTOR_WORDS = (
    "MIT Apache ISC BSD GNU MPL EPL Mozilla Eclipse license license licensed".split()
)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices("bdklmnprstaeiou", k=rng.randint(5, 9))).title()


def _generate_notice(label: str, rng: random.Random) -> str:
    names, sentences = FAMILIES.get(label, _OTHER_LICENCES)
    if not names or (sentences and rng.random() < 0.3):
        return rng.choice(sentences)
    # Oversample the first name: it is the most common, regardless of how many aliases follow.
    name = rng.choice(names[: rng.choice((1, len(names), len(names)))])
    if label == UNKNOWN and rng.random() < 0.7:
        suffix = rng.choice(
            ("License", "Public License", "Software License", "Community License")
        )
        name = f"{_random_word(rng)} {suffix}"
    return rng.choice(_NOTICE_TEMPLATES).format(name + rng.choice(_VERSIONS))


def generate_training_paragraphs(
    count: int, background: Sequence[str], seed: int
) -> list[dict]:
    """Generate `text` and `labels` records: notices (alone, paired or in prose) and plain prose."""
    rng = random.Random(seed)
    labels = [*FAMILIES, *[UNKNOWN] * 2, *[NO_LICENCE] * 8]

    def sample_prose() -> str:
        return rng.choice(
            background if background and rng.random() < 0.6 else _HARD_NEGATIVES
        )

    def generate_negative() -> str:
        if rng.random() < 0.15:
            names = rng.choice(
                [family.names for family in FAMILIES.values() if family.names]
            )
            return rng.choice(_DISCUSSION_TEMPLATES).format(rng.choice(names))
        words = sample_prose().split()
        for distractor in rng.sample(_DISTRACTOR_WORDS, rng.randint(0, 2)):
            words.insert(
                rng.randint(0, len(words)), f"{distractor} {_random_word(rng)}"
            )
        start = rng.choice((0, rng.randint(0, len(words))))
        return " ".join(words[start:])

    def generate_record() -> dict:
        sampled_labels = {rng.choice(labels)}
        if sampled_labels <= FAMILIES.keys() and rng.random() < 0.2:
            sampled_labels.add(
                rng.choice(["all-rights-reserved", rng.choice(list(FAMILIES))])
            )
        parts = [
            generate_negative() if x == NO_LICENCE else _generate_notice(x, rng)
            for x in sorted(sampled_labels)
        ]
        parts += [sample_prose() for _ in range(rng.choice((0, 0, 0, 1, 3)))]
        if rng.random() < 0.15:
            parts.append(
                f"Copyright (c) {rng.randint(1990, 2030)} {_random_word(rng)}."
            )
        rng.shuffle(parts)
        return {"text": " ".join(parts), "labels": sorted(sampled_labels)}

    return [generate_record() for _ in range(count)]
