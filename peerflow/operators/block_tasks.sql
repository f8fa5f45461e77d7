-- Titles of block 'CPP': the name in any case, digits, '_' and at least one more character.
SELECT DISTINCT title FROM tasks WHERE regexp_full_match(title, '(?is)CPP[0-9]+_.+')
