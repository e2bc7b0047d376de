-- One row per watched code from its entry with the highest entry_no.
SELECT code, entry_no, market, name_zh, name_ko, sector FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY entry_no DESC) AS rn FROM watchlist
) WHERE rn = 1
