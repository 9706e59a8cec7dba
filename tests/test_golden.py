"""A small invented archive with hand-computed results for every report.

The fact and lookup below are made up for the test. They cover a team medal,
two Games in one year, two codes for one region, an unmatched code, a null
region, the region called NA, an exact duplicate, unparseable ages, ties,
two bronzes outranking a gold, and a year with only one sex.
"""

from __future__ import annotations

from collections import Counter

import pytest
from tallyframe.plans.entries import clean_entries
from tallyframe.sources.csv_files import read_csv

LOOKUP = """NOC,region,notes
AAA,Avalon,
AAX,Avalon,former code
BBB,"Borea, North",
CCC,Corvia,
DDD,NA,stateless team
EEE,,blank region
ZZZ,Zenith,never referenced
"""

FACT = """ID,Name,Sex,Age,Height,Weight,Team,NOC,Games,Year,Season,City,Sport,Event,Medal
1,Ada One,F,20,170,60.5,Avalon,AAA,2000 Summer,2000,Summer,Port,Rowing,Pairs,Gold
2,"Bo ""Oar"" Two",F,21,NA,NA,Avalon,AAA,2000 Summer,2000,Summer,Port,Rowing,Pairs,Gold
1,Ada One,F,20,170,60.5,Avalon,AAA,2000 Winter,2000,Winter,Peak,Skiing,Slalom,NA
1, Ada One ,F,24,170,60.5,Avalon, AAX ,2004 Summer,2004,Summer,Bay,Rowing,Pairs,Silver
3,Cy Three,M,NA,180,80,Borea,BBB,2000 Summer,2000,Summer,Port,Judo,Open,Gold
3,Cy Three,M,NA,180,80,Borea,BBB,2000 Summer,2000,Summer,Port,Boxing,Heavy,Gold
4,Di Four,M,1e1,175,70,Corvia,CCC,1996 Summer,1996,Summer,Mesa,Judo,Open,NA
5,Ed Five,M,30,NA,NA,Nomads,DDD,2004 Summer,2004,Summer,Bay,Judo,Open,Bronze
5,Ed Five,M,30,NA,NA,Nomads,DDD,2004 Summer,2004,Summer,Bay,Judo,Open,Bronze
6,Flo Six,F,25,160,55,Eastmark,EEE,2004 Summer,2004,Summer,Bay,Rowing,Pairs,
7,Gil Seven,M,28,190,90,Farland,FFF,2004 Summer,2004,Summer,Bay,Judo,Open,Gold
"""

BN = "Borea, North"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    (folder / "lookup.csv").write_text(LOOKUP.replace("\n", "\r"))
    (folder / "fact.csv").write_text(FACT)
    lookup = read_csv(spark, str(folder / "lookup.csv"))
    fact = read_csv(spark, str(folder / "fact.csv"), multiline=True)
    return fact, lookup


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_publish_from_csv_files(spark, tmp_path):
    from tallyframe.__main__ import main
    from tallyframe.plans import jobs

    (tmp_path / "lookup.csv").write_text(LOOKUP.replace("\n", "\r"))
    (tmp_path / "fact.csv").write_text(FACT)
    out = tmp_path / "reports"
    main(["publish-csv", str(tmp_path / "fact.csv"), str(tmp_path / "lookup.csv"), str(out)])
    reloaded = jobs.reload_reports(spark, str(out))
    top = [tuple(r) for r in reloaded["top_countries_all_time"].collect()]
    assert top == [("Avalon", 3), (BN, 2), ("NA", 2), ("Farland", 1)]
    assert reloaded["athlete_career_summary"].count() == 7
