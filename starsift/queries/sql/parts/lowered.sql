-- `lower` maps letter by letter, which misses the dotted I and the final sigma.
lower(regexp_replace(replace($value, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
