"""Usual wordings of licence notices, by licence family, and sentences that only mention licences."""

NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "Distributed under the GPL, version 2 or later.",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public "
        "License.",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This article is distributed under the terms of the Creative Commons Attribution 4.0 International License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ),
    "all-rights-reserved": (
        "All rights reserved.",
        "Copyright by the publisher. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the copyright holder.",
    ),
}

MENTIONS = (
    "He lost his driving licence after the accident.",
    "The restaurant was granted a licence to serve alcohol.",
    "The city renewed the taxi licence for another year.",
    "Copyright law differs from country to country.",
    "The company sells a software license for each computer.",
    "A fishing license can be bought at the town hall.",
    "She has a licence to teach and works in a public school.",
    "The court heard the copyright case on Monday.",
    "The general public was invited to the opening.",
    "Poetic license allows an author to bend the facts.",
    "Their licence fee pays for public broadcasting.",
    "The foundation published a free guide to the software.",
)

# Every notice above has one of these; a paragraph without any is no notice.
SIGNS = (r"(?i)licen[sc]e|copyright|rights reserved|creative commons|\bcc[ -]?(by|0)\b|\b[al]?gpl\b|public domain"
         r"|permission is hereby|redistribution and use")
