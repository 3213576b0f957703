"""A tiny raw archive, few enough rows to check by hand.

All stations, names, coordinates and readings are made up for the tests. Trailing padding is
left off some lines on purpose, so the readers meet short lines. A station is called by the
number ending its id.
"""

from __future__ import annotations

import gzip
import os

STATIONS = [
    "NZM00000001 -41.0000  174.0000   12.0    HARBOUR                        GSN     09301",
    "NZM00000002 -42.0000  174.0000  300.5    HARBOUR",
    "NZM00000003 -44.0000 -176.5000           OUTER ISLE, EAST",
    "USC00000004  36.0000 -120.0000  100.0 CA VALLEY                         GSN HCN 72004",
    "USW00000005  36.0000 -120.0000  100.0 CA VALLEY ANNEX                       CRN",
    "CA000000006  50.0000 -100.0000  400.0    PRAIRIE",
    "XX000000007   0.0000    0.0000    0.0    BUOY",
]

COUNTRIES = ["CA Canada", "FR France", "NZ New Zealand", "US United States"]

STATES = ["CA CALIFORNIA", "TX TEXAS"]

INVENTORY = [
    "NZM00000001 -41.0000  174.0000 PRCP 1950 2017",
    "NZM00000001 -41.0000  174.0000 SNOW 1960 1990",
    "NZM00000001 -41.0000  174.0000 SNWD 1960 1990",
    "NZM00000001 -41.0000  174.0000 TMAX 1940 2017",
    "NZM00000001 -41.0000  174.0000 TMIN 1940 2017",
    "NZM00000001 -41.0000  174.0000 WESF 1980 2017",
    "NZM00000002 -42.0000  174.0000 PRCP 2000 2010",
    "NZM00000003 -44.0000 -176.5000 WESD 2005 2006",
    "USC00000004  36.0000 -120.0000 TMAX 1900 2017",
    "USC00000004  36.0000 -120.0000 TMIN 1900 2017",
    "USW00000005  36.0000 -120.0000 PRCP 2001 2017",
    "CA000000006  50.0000 -100.0000 TMIN 1990 2016",
]

# A leap day, a duplicate row, a quality-flagged value, a missing value and an orphan station.
DAILY = {
    2016: [
        "NZM00000001,20160101,TMAX,220,,,S,",
        "NZM00000001,20160101,TMIN,120,,,S,",
        "NZM00000001,20160101,PRCP,10,,,S,0900",
        "CA000000006,20160229,TMIN,-250,,,C,",
    ],
    2017: [
        "NZM00000001,20170101,TMIN,100,,,S,",
        "NZM00000001,20170101,TMIN,100,,,S,",
        "NZM00000001,20170101,PRCP,0,T,,S,",
        "NZM00000001,20170102,PRCP,30,,X,S,",
        "NZM00000001,20170103,PRCP,,,,S,",
        "USC00000004,20170101,TMAX,150,,,7,0700",
        "USC00000004,20170101,TMIN,10,,,7,0700",
        "USC00000099,20170101,PRCP,8,,,7,",
    ],
}


def write_raw_archive(root: str) -> str:
    """Write the archive in its published layout: yearly gzip CSV files and fixed-width text files."""
    os.makedirs(f"{root}/daily", exist_ok=True)
    for year, rows in DAILY.items():
        with gzip.open(f"{root}/daily/{year}.csv.gz", "wt") as f:
            f.write("\n".join(rows) + "\n")
    for name, lines in (("stations", STATIONS), ("countries", COUNTRIES), ("states", STATES), ("inventory", INVENTORY)):
        with open(f"{root}/{name}.txt", "w") as f:
            f.write("\n".join(lines) + "\n")
    return root
