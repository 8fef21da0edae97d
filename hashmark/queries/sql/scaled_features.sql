-- uses: model_plays
WITH stacked AS (
    UNPIVOT model_plays ON COLUMNS(* EXCLUDE (game_id, play_id, pass_complete_flag)) INTO NAME feature VALUE value
),
fits AS (
    SELECT feature, unnest(['standard', 'minmax', 'maxabs']) AS scaler, unnest([avg(value), min(value), 0]) AS origin,
        unnest([stddev_pop(value), max(value) - min(value), max(abs(value))]) AS unit
    FROM stacked
    GROUP BY feature
)
PIVOT (
    SELECT game_id, play_id, scaler, pass_complete_flag, feature, if(unit < 1e-9, 0, (value - origin) / unit) AS scaled
    FROM stacked JOIN fits USING (feature)
)
ON feature IN ('yardline_true', 'snap_y_diff', 'pass_x_diff', 'pass_coord_area', 'pass_time')
USING first(scaled)
