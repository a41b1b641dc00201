-- Forms that are one edit apart have a common start and a common end that leave at most one character of each.
-- uses: header_parties
WITH RECURSIVE clients AS (
    SELECT client, count(*) AS order_count, regexp_replace(lower(client), '[^\pL\pN]', '', 'g') AS plain
    FROM header_parties
    WHERE client <> ''
    GROUP BY client
), links AS (
    SELECT a.client AS member, b.client AS neighbour
    FROM clients a JOIN clients b ON abs(length(a.plain) - length(b.plain)) <= 1
    WHERE a.plain = b.plain AND a.plain <> ''
       OR least(length(a.plain), length(b.plain)) >= 8
          AND (left(a.plain, 3) = left(b.plain, 3) OR right(a.plain, 3) = right(b.plain, 3))
          AND list_bool_or([left(a.plain, i) = left(b.plain, i)
                                AND list_has_any([a.plain[i + 1:], a.plain[i + 2:]], [b.plain[i + 1:], b.plain[i + 2:]])
                            FOR i IN range(length(a.plain) + 1)])
), reach AS (
    SELECT client AS origin, order_count AS own_count, client AS member FROM clients
    UNION
    SELECT origin, own_count, neighbour FROM reach JOIN links USING (member)
)
SELECT origin AS client, own_count AS order_count,
       first(member ORDER BY clients.order_count DESC, member) AS canonical, count(*) AS spellings
FROM reach JOIN clients ON clients.client = member
GROUP BY origin, own_count
