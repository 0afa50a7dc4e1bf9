-- uses: typed_inbox
SELECT * EXCLUDE (typed_date, typed_amount) FROM typed_inbox WHERE reason <> ''
