-- Each language edit once, with its code as the language list spells it.
SELECT DISTINCT *,
       nullif(lower(regexp_replace(match_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS pattern,
       (SELECT arg_min(list_value, list_pos) FROM option_lists
        WHERE list_name = 'language'
          AND lower(list_value) = lower(regexp_replace(lang, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))) AS code
FROM language_overrides
