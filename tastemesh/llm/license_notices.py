"""Default phrases and templates for the licence scan."""

# Licence names mapped to labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Pairs of a label and one sentence from the licence's standard notice. Licences in the same family differ by
# a word or a digit, so their templates have under ten distinct words and must match in full.
TEMPLATES = (
    ("agpl-3.0", "under the GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-4.0", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    (
        "cc-by-nc-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0"),
    (
        "cc-by-nd-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    (
        "cc-by-sa-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("cc0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-2.0", "under the GNU General Public License, version 2"),
    ("gpl-3.0", "under the GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
    ),
    ("lgpl-2.1", "under the GNU Lesser General Public License, version 2"),
    ("lgpl-3.0", "under the GNU Lesser General Public License, version 3"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
