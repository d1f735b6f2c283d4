"""Notice templates for the license scan, in each license's official or customary wording."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice and its label. A match must contain every word in ``keywords``, which disambiguate similar notices."""

    label: str
    text: str
    keywords: str = ""


# Exact-match phrases (consecutive words) and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# GNU license qualifiers and Creative Commons license conditions, keyed by label.
_GNU = {"gpl": "", "lgpl": "Lesser", "agpl": "Affero"}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("reserved", "All rights reserved"),
    LicenseTemplate("mit", "under the MIT License", "mit license"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", "mit"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("apache-2.0", "under the Apache License, Version 2.0", "apache 2"),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0", "apache 2"),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", "cc0"),
    *(
        LicenseTemplate(
            label,
            wording.format(f"GNU {qualifier} General Public License"),
            f"{qualifier} general",
        )
        for label, qualifier in _GNU.items()
        for wording in (
            "licensed under the {}",
            "is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
            "the Free Software Foundation",
        )
    ),
    *(
        template
        for label, conditions in _CREATIVE_COMMONS.items()
        for template in (
            LicenseTemplate(label, f"under {label} 4.0", label),
            LicenseTemplate(
                label,
                f"under a Creative Commons {conditions} 4.0 International License",
                conditions,
            ),
        )
    ),
)
