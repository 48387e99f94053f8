-- One row per payment and numeric column; x is null unless finite.
SELECT * FROM {_cards} UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^(time_s|v\d+|amount)$')))
