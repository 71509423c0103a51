"""Small hand-written feeds (invented for the tests) and helpers to write them."""

from __future__ import annotations

import os

GOLDEN_CONFIRMED = """Province/State,Country/Region,Lat,Long,1/30/20,1/31/20,2/1/20
,Aland,10.5,20.25,1,3,6
North,"Borea, South",-5.0,100.0,2,5,4
, Azerbaijan,40.0,47.5,0,1,1
Ship,Cressia,,,4,6,9
East,Cressia,50.0,-60.0,7,7,10
"""

GOLDEN_DEATHS = """Province/State,Country/Region,Lat,Long,1/30/20,1/31/20,2/1/20
,Aland,10.5,20.25,0,1,1
North,"Borea, South",-5.0,100.0,0,0,2
, Azerbaijan,40.0,47.5,0,0,1
Ship,Cressia,,,1,1,2
East,Cressia,50.0,-60.0,0,2,3
"""

GOLDEN_RECOVERED = """Province/State,Country/Region,Lat,Long,1/30/20,1/31/20,2/1/20
,Azerbaijan,40.0,47.5,0,0,1
,Aland,10.5,20.25,0,1,3
North,"Borea, South",-5.0,100.0,1,,4
Ship,Cressia,,,0,2,3
,Cressia,55.0,-100.0,5,6,7
"""

# Expected daily panel, worked out by hand; an empty field is null.
GOLDEN_PANEL = """Province/State,Country,latitude,longitude,Date,loc_id,Key,Confirmed,Deaths,Recovered
Not defined,Aland,10.5,20.25,2020-01-30,0,0,1,0,0
Not defined,Aland,10.5,20.25,2020-01-31,0,1,2,1,1
Not defined,Aland,10.5,20.25,2020-02-01,0,2,3,0,2
North,"Borea, South",-5.0,100.0,2020-01-30,1,3,2,0,1
North,"Borea, South",-5.0,100.0,2020-01-31,1,4,3,0,
North,"Borea, South",-5.0,100.0,2020-02-01,1,5,-1,2,4
Not defined,Azerbaijan,40.0,47.5,2020-01-30,2,6,0,0,0
Not defined,Azerbaijan,40.0,47.5,2020-01-31,2,7,1,0,0
Not defined,Azerbaijan,40.0,47.5,2020-02-01,2,8,0,1,1
Ship,Cressia,,,2020-01-30,3,9,4,1,0
Ship,Cressia,,,2020-01-31,3,10,6,1,2
Ship,Cressia,,,2020-02-01,3,11,9,2,3
East,Cressia,50.0,-60.0,2020-01-30,4,12,7,0,
East,Cressia,50.0,-60.0,2020-01-31,4,13,0,2,
East,Cressia,50.0,-60.0,2020-02-01,4,14,3,1,
"""

CSV_IDS = ("Province/State", "Country/Region", "Lat", "Long")


def write_text(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def feed_csv(ids_and_counts: list[tuple], headers: list[str]) -> str:
    """CSV text of a feed from (province, country, lat, lon, counts...) tuples; None is empty."""
    lines = [",".join(list(CSV_IDS) + headers)]
    for row in ids_and_counts:
        cells = []
        for v in row:
            if v is None:
                cells.append("")
            elif isinstance(v, str) and ("," in v or '"' in v):
                cells.append('"' + v.replace('"', '""') + '"')
            else:
                cells.append(str(v))
        lines.append(",".join(cells))
    return "\n".join(lines) + "\n"
