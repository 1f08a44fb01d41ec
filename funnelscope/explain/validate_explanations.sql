-- Missing request fields and a status per explanation call.
WITH v AS (
  SELECT call_id, reply, error,
         list_filter([
           CASE WHEN channel IS NULL THEN 'channel' END, CASE WHEN n IS NULL THEN 'n' END,
           CASE WHEN activation_rate IS NULL THEN 'activation_rate' END,
           CASE WHEN drop_step IS NULL THEN 'drop_step' END, CASE WHEN drop_pct IS NULL THEN 'drop_pct' END,
           CASE WHEN tier IS NULL THEN 'tier' END, CASE WHEN evidence_bullets IS NULL THEN 'evidence_bullets' END
         ], lambda x: x IS NOT NULL) AS missing,
         regexp_replace(replace(list_filter(string_split(regexp_replace(reply, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(10)), lambda l: starts_with(l, 'WHY:'))[-1], 'WHY:', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS why, regexp_replace(replace(list_filter(string_split(regexp_replace(reply, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(10)), lambda l: starts_with(l, 'FIX:'))[-1], 'FIX:', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS fix, regexp_replace(replace(list_filter(string_split(regexp_replace(reply, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), chr(10)), lambda l: starts_with(l, 'METRIC:'))[-1], 'METRIC:', ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS metric
  FROM explanation_calls
)
SELECT call_id, missing AS missing_fields,
       CASE WHEN len(missing) > 0 THEN array_to_string(missing, ', ') END AS missing_text,
       CASE WHEN len(missing) > 0 THEN 'missing_fields'
            WHEN error IS NOT NULL OR reply IS NULL THEN 'call_failed'
            WHEN why IS NULL OR fix IS NULL OR metric IS NULL THEN 'incomplete_reply'
            ELSE 'ok' END AS status
FROM v
