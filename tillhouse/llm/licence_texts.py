"""Text templates for detecting common licences."""

# Licence names as they appear in notices, keyed by SPDX identifier.
_LICENCE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free"
    " Software Foundation, either version {} of the License, or (at your option) any later version"
)

# Excerpts from licences and their standard notices that grant or reserve rights.
_PASSAGES = [
    ("AGPL-3.0", _GNU_NOTICE.format("Affero General", 3)),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    ("GPL-2.0", _GNU_NOTICE.format("General", 2)),
    ("GPL-3.0", _GNU_NOTICE.format("General", 3)),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("LGPL-3.0", _GNU_NOTICE.format("Lesser General", 3)),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("Proprietary", "All rights reserved"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
]

# (licence identifier, template text) pairs.
TEMPLATES = (
    *(
        (licence, f"under {name}")
        for licence, names in _LICENCE_NAMES.items()
        for name in names
    ),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in _LICENCE_NAMES),
    *_PASSAGES,
)
