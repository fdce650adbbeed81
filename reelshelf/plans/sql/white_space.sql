-- The characters that have Unicode's White_Space property, as one string.
SELECT string_agg(chr(code::INT), '') AS blanks
FROM unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288]) AS t(code)
