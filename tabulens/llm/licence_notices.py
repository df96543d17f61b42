"""Labelled paragraphs used as training data and templates by the licence classifier."""

# Common one-line notices and the opening words of the standard texts, keyed by licence family.
NOTICES = {
    "MIT": (
        "Licensed under the MIT License.",
        "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License.",
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements.",
    ),
    "BSD": (
        "Licensed under the BSD License.",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "GPL": (
        "Licensed under the GNU General Public License.",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "Licensed under the GNU GPL.",
        "Licensed under GPLv2.",
        "Licensed under GPLv3.",
        "SPDX-License-Identifier: GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License.",
        "GNU Lesser General Public License, version 3",
        "Licensed under the LGPL.",
        "SPDX-License-Identifier: LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License.",
        "GNU Affero General Public License, version 3",
        "Licensed under the AGPL.",
        "SPDX-License-Identifier: AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License.",
        "Mozilla Public License, Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution 3.0 Unported License",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "CC BY-SA 3.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under the Creative Commons Attribution-ShareAlike License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "CC BY-ND 3.0",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "CC BY-NC 3.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": (
        "Released into the public domain.",
        "Dedicated to the public domain.",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or"
        " by any means without the prior written permission of the publisher.",
    ),
}

# Prefixes and synonyms for "Licensed", used to augment one-line notices.
SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "The source code is",
    "Content is",
    "Text is",
)
VERBS = ("licensed", "released", "distributed", "published", "available", "provided")

# Text that uses licence vocabulary but belongs to none of the families.
HARD_NEGATIVES = (
    "You need a fishing license to use this lake.",
    "The museum is open to the general public free of charge.",
    "All seats are reserved, and all rights of way are marked on the map.",
    "They studied at MIT before moving to a software company.",
    "The Apache web server is at version 2.4.",
    "This restaurant is licensed under the laws of the state.",
    "Licensed under the terms of a separate agreement.",
    "Licensed under the Eclipse Public License.",
    "Licensed under the Artistic License, Version 2.0.",
    "Licensed under the Open Government License.",
    "SPDX-License-Identifier: Zlib",
    "Permission to enter is granted to any person with a ticket.",
    "The report was released under pressure from the public.",
    "Version 3 of the program fixes the following faults.",
    "A creative commons of gardens is shared by the town.",
    "See the license file for details.",
)
