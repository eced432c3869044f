trim(regexp_replace($value, $white_space, ' ', 'g'), ' ')
