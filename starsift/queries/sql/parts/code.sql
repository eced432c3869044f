-- `upper` maps letter by letter, which misses the sharp s.
upper(replace(regexp_replace($value, '^' || $white_space || '|' || $white_space || '$', '', 'g'), 'ß', 'ss'))
