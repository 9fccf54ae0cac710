-- The characters that are stripped from the ends of a text.
SELECT string_agg(chr(code::INT), '') AS characters
FROM range(12289) t(code)
WHERE code BETWEEN 9 AND 13 OR code BETWEEN 28 AND 32 OR code BETWEEN 8192 AND 8202
   OR code IN (133, 160, 5760, 8232, 8233, 8239, 8287, 12288)
