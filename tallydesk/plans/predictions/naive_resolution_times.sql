-- The held-out resolutions, each with the training mean on the logarithmic scale.
WITH usable AS (SELECT *, ttr_micros / 3.6e9 AS hours FROM (${local_tickets}) WHERE closed)
SELECT ticket_key, hours AS actual_hours,
       (SELECT exp(avg(ln(1 + hours))) - 1 FROM usable WHERE hours >= 0 AND resolved < ${model_cut})
           AS predicted_hours
FROM usable
WHERE hours >= 0 AND created >= ${model_cut}
