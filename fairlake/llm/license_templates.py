"""Text templates used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label, its text, and the minimum fraction of its words that a span must match."""

    label: str
    text: str
    min_coverage: float = 1.0


# Short phrases that name a license. Every word must match.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)
OTHER_PHRASES = (
    LicenseTemplate("gpl-2", "gnu general public license version 2"),
    LicenseTemplate("gpl-3", "gnu general public license version 3"),
    LicenseTemplate("lgpl", "gnu lesser general public license"),
    LicenseTemplate("agpl", "gnu affero general public license"),
    LicenseTemplate("mpl-2", "mozilla public license version 2"),
    LicenseTemplate("cc-by-sa", "cc by sa"),
    LicenseTemplate("cc-by-nd", "cc by nd"),
    LicenseTemplate("cc-by-nc", "creative commons attribution noncommercial"),
    LicenseTemplate("cc0", "cc0 1.0 universal"),
    LicenseTemplate("all-rights-reserved", "all rights reserved"),
)

# Excerpts from the standard notices of public licenses. These allow fuzzy matches.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        0.7,
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        0.85,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        0.7,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        0.7,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.7,
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        0.7,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
        0.7,
    ),
)

TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES
