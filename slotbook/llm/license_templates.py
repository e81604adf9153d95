"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A phrase of two or more words identifying the license ``label``, and its match threshold."""

    label: str
    text: str
    min_similarity: float = 0.85


# Names of the most common licenses, which must match exactly.
LICENSE_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License", 1.0),
    LicenseTemplate("apache", "Apache License", 1.0),
    LicenseTemplate("cc-by", "CC BY", 1.0),
    LicenseTemplate("mit", "MIT License", 1.0),
)

# Additional license names and the standard notices included in licensed works.
LICENSE_NOTICES = (
    LicenseTemplate("lgpl", "GNU Lesser General Public License", 1.0),
    LicenseTemplate("agpl", "GNU Affero General Public License", 1.0),
    LicenseTemplate("mpl", "Mozilla Public License", 1.0),
    LicenseTemplate("cc-by", "Creative Commons Attribution", 1.0),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nd", "CC BY-ND", 1.0),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("cc0", "CC0 1.0 Universal", 1.0),
    LicenseTemplate("proprietary", "All rights reserved", 1.0),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
        0.97,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
