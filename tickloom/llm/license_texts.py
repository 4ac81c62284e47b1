"""Reference texts for training the licence classifier and confirming its predictions."""

# Standard notices and characteristic sentences of the licence texts, keyed by licence family.
TEMPLATES = {
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "Apache": (
        "Apache License 2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Available under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
    ),
    "BSD": (
        "BSD 3-Clause License",
        "Distributed under the BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "ISC License",
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL": (
        "GNU General Public License",
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL, version 2.",
        "Licensed under the GPLv3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL, version 2.1.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Mozilla Public License Version 2.0",
        "Licensed under the Mozilla Public License.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "Licensed under CC BY 4.0.",
        "Available under CC BY 3.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License 3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "Licensed under CC BY-NC 4.0.",
        "Available under CC BY-NC-SA 3.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "Released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
}

# Paragraphs that resemble the templates but grant none of those licences.
HARD_NEGATIVES = (
    "Licensed under the Eclipse Public License, Version 2.0.",
    "Released under the Artistic License 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This font is licensed under the SIL Open Font License, Version 1.1.",
    "This work is licensed under the Open Government Licence, version 3.",
    "Licensed under the European Union Public License, version 1.2.",
    "This project is licensed under the terms of the zlib license.",
    "Available under the Open Database License.",
    "Released under a custom license.",
    "Licensed under the Server Side Public License.",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: Zlib",
    "SPDX-License-Identifier: BSL-1.0",
    "You need a license to drive on a public road.",
    "The premises are licensed under the local act to sell wine.",
    "The report was released under the freedom of information act.",
    "The museum is open to the general public, free of charge.",
    "They studied at MIT and then worked on free software.",
    "MIT published the course notes.",
    "The Apache web server, version 2.0, reads this file first.",
    "Apache helicopters were used in the exercise.",
    "The program runs on BSD and on GNU systems.",
    "Mozilla released version 3 of the browser.",
    "All seats are reserved, and all citizens have the same rights.",
    "The commons were a source of creative work.",
    "Please send a copy by mail and cc the team.",
    "Permission was granted to modify the building.",
    "The domain is public knowledge.",
)

# Boilerplate that often accompanies a notice without affecting the licence.
CONTEXT_TEXTS = (
    "",
    "Copyright (c) 2020 The Authors.",
    "See the LICENSE file for details.",
    "This software is provided as is, without warranty of any kind.",
    "Except where otherwise noted, the content of this site is",
    "This code is distributed under the",
)

# This notice marks a text as proprietary unless an accompanying licence overrides it.
RIGHTS_RESERVED_NOTICE = "Copyright 2019 Example Ltd. All rights reserved."
