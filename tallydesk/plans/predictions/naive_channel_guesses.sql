-- The tickets to be guessed, each with the commonest training channel.
WITH marked AS (
    SELECT *, channel IN ('Email', 'Portal', 'Live Chat', 'Phone') AS known FROM tickets
)
SELECT ticket_key, channel,
       (SELECT mode(channel) FROM marked WHERE known AND created < ${model_cut}) AS guess
FROM marked
WHERE channel IS NULL OR known AND created >= ${model_cut}
