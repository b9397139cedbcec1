"""Default templates for license scanning."""

# Common names and standard notice text of well-known licenses, keyed by SPDX identifier.
NOTICES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "MIT": (
        "the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    "ISC": (
        "the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL-2.0": (
        "Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0",),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}

# The GNU and Creative Commons families each use standard wording, so their notices are generated.
_GNU_NAMES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = (
    ("GPL", "2"),
    ("GPL", "3"),
    ("LGPL", "2.1"),
    ("LGPL", "3"),
    ("AGPL", "3"),
)
NOTICES |= {
    f"{family}-{float(version)}": (
        f"GNU {_GNU_NAMES[family]} Public License, version {version}",
        f"GNU {_GNU_NAMES[family]} Public License v{version}",
        f"you can redistribute it and/or modify it under the terms of the GNU {_GNU_NAMES[family]} Public License as "
        f"published by the Free Software Foundation, either version {version} of the License",
    )
    for family, version in _GNU_VERSIONS
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
NOTICES |= {
    f"CC-{terms}-{version}": (
        f"CC {terms} {version}",
        f"Creative Commons {'-'.join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split('-'))} {version}",
    )
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
}


def default_templates() -> list[tuple[str, str]]:
    """Return (license, template text) pairs for each license's notices and its SPDX tag."""
    return [
        (name, text)
        for name, texts in NOTICES.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
