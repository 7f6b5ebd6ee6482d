"""DuckDB reference query for the expected final output of the streaming attribution job."""

ATTRIBUTED_CLICKS = """
    SELECT display_id, ad_id, uuid, i.shown_at::DATE AS shown_day
    FROM ad_impressions i JOIN display_events e USING (display_id)
    WHERE clicked = 1 AND ad_id IS NOT NULL AND uuid IS NOT NULL
      AND abs(epoch_us(i.shown_at) - epoch_us(e.shown_at)) <= 3600000000
"""
