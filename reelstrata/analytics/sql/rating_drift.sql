WITH yearly AS (
    FROM @identified_ratings
    QUALIFY row_number() OVER (PARTITION BY imdbId, fileYear ORDER BY imdbVotes DESC, imdbScore DESC) = 1
)
SELECT y.imdbId, y.fileYear, p.fileYear AS previousFileYear, y.imdbScore, y.imdbVotes,
       y.imdbScore - p.imdbScore AS scoreChange, y.imdbVotes::BIGINT - p.imdbVotes AS votesChange
FROM yearly y JOIN yearly p ON y.imdbId = p.imdbId AND y.fileYear > p.fileYear
QUALIFY p.fileYear = max(p.fileYear) OVER (PARTITION BY y.imdbId, y.fileYear)
