-- The last layer's outputs for each row of `vectors`.
WITH RECURSIVE neurons AS (
    SELECT model_name, depth, j, layer.activation, layer.bias[j]::DOUBLE AS bias,
        [w[j]::DOUBLE FOR w IN layer.weights] AS weights
    FROM stored_models,
        unnest(layers) WITH ORDINALITY AS stacked (layer, depth),
        unnest(range(1, len(layer.bias) + 1)) AS outputs (j)
), pass AS (
    SELECT grp, id, model_name, 0::BIGINT AS depth, inputs::DOUBLE[] AS x FROM vectors
    UNION ALL
    SELECT grp, id, model_name, depth, CASE activation
        WHEN 'relu' THEN [greatest(v, 0) FOR v IN z]
        WHEN 'sigmoid' THEN [1 / (1 + exp(least(-v, 700))) FOR v IN z]
        ELSE [exp(v - list_max(z)) / list_sum([exp(u - list_max(z)) FOR u IN z]) FOR v IN z] END
    FROM (
        SELECT grp, id, pass.model_name, neurons.depth, activation,
            list(bias + list_dot_product(x, weights) ORDER BY j) AS z
        FROM pass JOIN neurons ON neurons.model_name = pass.model_name AND neurons.depth = pass.depth + 1
        GROUP BY ALL
    )
)
SELECT grp, id, model_name, (generate_subscripts(x, 1) - 1)::INT AS output_no, unnest(x) AS score
FROM pass JOIN (SELECT model_name, len(layers) AS depth FROM stored_models) USING (model_name, depth)
