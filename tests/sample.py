"""Sample landing files for a few fictional movies, with hand-computed expected gold rows."""

RATINGS_HEADER = "Title,Movie Link,Year,Duration,MPA,Rating,Votes,budget,grossWorldWWide,gross_US_Canada,Opening\n"

LANDED_FILES = {
    "ratings/Data/2009/merged_movies_data_2009.csv": RATINGS_HEADER
    + "Old,/title/tt4/,2009,2h,R,9.9,1M\n",
    "ratings/Data/2010/merged_movies_data_2010.csv": RATINGS_HEADER
    + 'Dawn,/title/tt1/?a,2010,1h 45m,R,7.0,350K,"$1,000","$3,000"\n' * 2
    + "Ebb,/title/tt2/,2010,45m,PG,N/A,10K\n"
    + "Uncatalogued,/title/tt9/,2010,2h,G,8.0,987\n",
    "ratings/Data/2025/merged_movies_data_2025.csv": RATINGS_HEADER
    + "Dawn, /title/tt1/?b ,2010,,R,7.5,2.01M\n",
    "ratings/Data/2025/imdb_movies_2025.csv": "Title,Movie Link\nDawn,/title/tt1/?b\n",
    "ratings/Data/extras/advanced_movies_details_1.csv": "Movie Link,budget\n/title/tt1/,$5\n",
    "ratings/Data/2025/merged_movies_data_2025.csv.bak": RATINGS_HEADER
    + "Stray,/title/tt1/,2010,,R,10,1\n",
    "catalog/titles.csv": (
        "id,title,type,description,release_year,age_certification,runtime,genres,production_countries,seasons,"
        "imdb_id,imdb_score,imdb_votes,tmdb_popularity,tmdb_score\r\n"
        'tm1, Dawn ,MOVIE,"Says ""go"",\nleaves",2010.0,R,105,[\'drama\'],[\'US\'],,TT1,6.0,100,1.5,7.9\r\n'
        "tm2,Ebb,Movie,,2010,,95 min,[],[],,tt2,5.5,20,,\r\n"
        "tm3,Dawn,MOVIE,A namesake,2010,PG,90,[],[],,,7.4,9,,\r\n"
        "tm4,Old,MOVIE,,TBD,R,120,[],[],,tt4,4.0,7,,\r\n"
        "tm5,,MOVIE,,2010,R,80,[],[],,,1.0,1,,\r\n"
        "ts6,Series,SHOW,,2010,TV-MA,30,[],[],2.0,,9.0,1,,\r\n"
    ),
    "catalog/credits.csv": (
        "person_id,id,name,character,role\n"
        "9,tm1,Second Director,,DIRECTOR\n"
        "7,tm1, Ann ,,Director\n"
        "1,tm1,Lead,Self,ACTOR\n"
        "7,tm2,Ann,,DIRECTOR\n"
        "3,tm3,Outranked,,DIRECTOR\n"
    ),
}

EXPECTED_GOLD_ROWS = [
    (
        "Dawn",
        'Says "go",\nleaves',
        2010,
        "R",
        105,
        "['drama']",
        "['US']",
        "/title/tt1/?b",
        7.5,
        2010000,
        1.5,
        7,
        "Ann",
    ),
    (
        "Ebb",
        None,
        2010,
        None,
        None,
        "[]",
        "[]",
        "/title/tt2/",
        5.5,
        10000,
        None,
        None,
        "Ann",
    ),
    ("Old", None, None, "R", 120, "[]", "[]", None, 4.0, 7, None, None, None),
]
EXPECTED_REPORT_ROWS = {
    "movies_per_year": [(2010, 2), (None, 1)],
    "top_directors": [("Ann", 2)],
    "top_age_certifications": [("R", 2)],
}
