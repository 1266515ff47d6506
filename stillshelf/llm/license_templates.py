"""Text templates and phrases used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text to match. ``marks`` holds the keywords that distinguish it from others."""

    label: str
    marks: str
    text: str


# Phrases that match wherever their words appear consecutively, mapped to their labels.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Common licenses as (label, distinguishing keywords, name).
_LICENSE_NAMES = (
    ("mit", "mit", "MIT License"),
    ("isc", "isc", "ISC License"),
    ("bsd", "bsd", "BSD License"),
    ("bsd", "bsd", "BSD 2-Clause License"),
    ("bsd", "bsd", "BSD 3-Clause License"),
    ("apache-2.0", "apache 2", "Apache License, Version 2.0"),
    ("apache-2.0", "apache 2", "Apache License 2.0"),
    ("mpl-2.0", "mozilla 2", "Mozilla Public License 2.0"),
    ("gpl", "general", "GNU General Public License"),
    ("gpl-2.0", "general 2", "GNU General Public License, version 2"),
    ("gpl-3.0", "general 3", "GNU General Public License, version 3"),
    ("lgpl", "lesser", "GNU Lesser General Public License"),
    ("agpl", "affero", "GNU Affero General Public License"),
    ("gfdl", "documentation", "GNU Free Documentation License"),
)
# Labels that are also a prefix of an SPDX identifier.
_SPDX_IDS = (
    "mit",
    "isc",
    "bsd",
    "apache-2.0",
    "mpl-2.0",
    "gpl-2.0",
    "gpl-3.0",
    "lgpl",
    "agpl",
    "cc0",
)
# Creative Commons license codes mapped to their full names.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation"
)
# The opening sentences of licenses and their standard notices.
_GRANT_TEMPLATES = (
    LicenseTemplate("gpl", "general", _GNU_GRANT.format("General")),
    LicenseTemplate("lgpl", "lesser", _GNU_GRANT.format("Lesser General")),
    LicenseTemplate("agpl", "affero", _GNU_GRANT.format("Affero General")),
    LicenseTemplate(
        "mit",
        "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "isc",
        "",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "bsd",
        "",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "apache-2.0",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain",
    ),
)

LICENSE_TEMPLATES = (
    *_GRANT_TEMPLATES,
    *(
        LicenseTemplate(label, keywords, f"under the {name}")
        for label, keywords, name in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(label, label, f"SPDX-License-Identifier: {label}")
        for label in _SPDX_IDS
    ),
    *(
        LicenseTemplate(f"cc-{code}", code, f"CC {code} 4.0")
        for code in _CREATIVE_COMMONS
    ),
    *(
        LicenseTemplate(f"cc-{code}", code, f"CC {code}")
        for code in _CREATIVE_COMMONS
        if code != "by"
    ),
    *(
        LicenseTemplate(f"cc-{code}", name, f"Creative Commons {name}")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0"),
    LicenseTemplate("reserved", "reserved", "All rights reserved"),
)
