"""Training text for the licence scanner."""

# Common one-line notices and the opening words of the published text or header, by licence family.
NOTICES = {
    "AGPL": [
        "Licensed under the GNU Affero General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "Released under the AGPL license",
        "SPDX-License-Identifier: AGPL",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "Released under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "Licensed under the BSD 2-Clause License",
        "Released under the BSD license",
        "SPDX-License-Identifier: BSD",
    ],
    "CC-BY": [
        "Licensed under a Creative Commons Attribution 4.0 International License",
        "Available under the Creative Commons Attribution License",
        "Licensed under CC BY 4.0",
        "https://creativecommons.org/licenses/by/4.0",
    ],
    "CC-BY-NC": [
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Available under the Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Available under the Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "https://creativecommons.org/licenses/by-nc/4.0",
    ],
    "CC-BY-ND": [
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Licensed under CC BY-ND 4.0",
        "https://creativecommons.org/licenses/by-nd/4.0",
    ],
    "CC-BY-SA": [
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Available under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0",
        "https://creativecommons.org/licenses/by-sa/4.0",
    ],
    "GPL": [
        "Licensed under the GNU General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "You should have received a copy of the GNU General Public License along with this program",
        "Released under the GPL license",
        "SPDX-License-Identifier: GPL",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "Released under the ISC license",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Released under the LGPL license",
        "SPDX-License-Identifier: LGPL",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Distributed under the terms of the MIT license",
        "Released under the MIT license",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "CC0 1.0 Universal Public Domain Dedication",
        "This work is dedicated to the public domain",
        "SPDX-License-Identifier: CC0",
        "SPDX-License-Identifier: Unlicense",
    ],
}

# Phrases that commonly precede or follow a notice of any licence family.
NOTICE_PREFIXES = [
    "This work is",
    "This project is",
    "The code is",
    "Content is",
    "Copyright (c) 2020 The Authors.",
]
NOTICE_SUFFIXES = [
    "version 2",
    "version 3",
    "or any later version",
    "See the LICENSE file.",
    "unless otherwise noted",
]

# Synthetic sentences that resemble a notice but do not grant a licence from any known family.
HARD_NEGATIVES = [
    "Licensed under the terms of a separate agreement",
    "Released under a license that is yet to be chosen",
    "Licensed under the Example Community License, Version 2.0",
    "The pilot was licensed under the old rules",
    "The prisoner was released under the amnesty",
    "A driving license is required, and a copy of the license must be shown",
    "The meeting is open to the general public",
    "They studied at MIT and now run an Apache web server on GNU Linux",
    "All seats are reserved and all rights must be respected",
    "Permission is granted to enter the site free of charge",
    "The creative use of the commons needs attribution",
    "Mozilla has released version 4.0 to the public",
    "The domain is in public use, and BSD is a family of systems",
    "SPDX-License-Identifier: LicenseRef-Other",
]
