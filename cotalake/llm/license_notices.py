"""Default notice templates for license scanning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# SPDX identifiers mapped to common notice wordings and the license's opening sentence.
_FIXED_NOTICE_TEXTS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2.0, January 2004",
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

# GNU licenses as (SPDX identifier prefix, full name, versions).
_GNU_LICENSES = (
    ("AGPL", "Affero General Public License", ("3",)),
    ("GPL", "General Public License", ("2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
)

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

NOTICES = (
    *((name, text) for name, texts in _FIXED_NOTICE_TEXTS.items() for text in texts),
    *(
        (f"{prefix}-{float(version)}", text)
        for prefix, name, versions in _GNU_LICENSES
        for version in versions
        for text in (
            f"licensed under the GNU {name}, version {version}",
            f"under the terms of the GNU {name} as published by the Free Software Foundation, "
            f"either version {version} of the License",
        )
    ),
    *(
        (f"CC-{terms}-{version}", text)
        for terms, name in _CREATIVE_COMMONS_LICENSES.items()
        for version in ("3.0", "4.0")
        for text in (
            f"Licensed under CC {terms} {version}",
            f"Creative Commons {name} {version}",
        )
    ),
)


def load_standard_notices(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    rows = [F.struct(F.lit(name), F.lit(text)) for name, text in NOTICES]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rows)))
        .toDF("license", "text")
    )
