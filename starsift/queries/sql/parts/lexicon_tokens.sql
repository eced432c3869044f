-- The tokens of a relation (doc, text), as the lexicon sees them.
SELECT doc, place, written, $lowered(written) AS token
FROM (
    SELECT doc, place, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS core,
        if(length(core) >= 2, core, piece) AS written
    FROM (
        SELECT doc, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (SELECT doc, string_split($cleaned(text), ' ') AS pieces FROM $value)
    )
)
WHERE length(written) >= 2
