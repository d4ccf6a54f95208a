"""The stages of the cube load in DuckDB SQL."""

from feedpulse.plans.common_sql import FEED, MESSAGES
from feedpulse.plans.cube_sql import COUNTER_SUMS, WHOLE_CUBE
from feedpulse.plans.users_sql import FACTS

_YESTERDAY_FILTER = "event_date = DATE '2022-06-26'"

FEED_LOG = f"WITH {FEED} SELECT * FROM feed"

MESSAGE_LOG = f"WITH {MESSAGES} SELECT * FROM sent"

YESTERDAYS_FEED = f"{FEED_LOG} WHERE {_YESTERDAY_FILTER}"

FEED_USER_DAILY = f"WITH {FACTS} SELECT * FROM feed_days"

MESSAGES_SENT = f"WITH {FACTS} SELECT * FROM outgoing"

MESSAGES_RECEIVED = f"WITH {FACTS} SELECT * FROM incoming"

MESSAGE_PARTICIPANTS = f"WITH {FACTS} SELECT event_date, user_id FROM message_days"

YESTERDAYS_MESSAGE_COUNTS = f"WITH {FACTS} SELECT * EXCLUDE (event_date) FROM message_days WHERE {_YESTERDAY_FILTER}"

PROFILE_VARIANTS = """
SELECT user_id, os, gender, age FROM feed_actions UNION SELECT user_id, os, gender, age FROM message_actions"""

PARTICIPANT_PROFILES = f"""
WITH {FACTS}
SELECT user_id, d.event_date, coalesce(f.os, s.os) AS os, coalesce(f.gender, s.gender) AS gender,
       coalesce(f.age, s.age) AS age
FROM message_days d LEFT JOIN last_feed f USING (user_id) LEFT JOIN last_sent s USING (user_id)"""

FILLED_PROFILES = f"""
WITH {FACTS}
SELECT event_date, user_id, f.os, f.gender, f.age,
       (f.os, f.gender, f.age) IS DISTINCT FROM (d.os, d.gender, d.age) AS was_filled
FROM facts f JOIN feed_days d USING (event_date, user_id)"""

YESTERDAYS_FACTS = f"WITH {FACTS} SELECT * FROM facts WHERE {_YESTERDAY_FILTER}"

OS_TOTALS = (
    f"WITH {FACTS} SELECT event_date, os, {COUNTER_SUMS} FROM facts GROUP BY ALL"
)

AGE_DIMENSION = f"{WHOLE_CUBE} WHERE dimension = 'age'"

LAST_TWO_LOADS = (
    f"{WHOLE_CUBE} WHERE event_date IN (DATE '2022-06-25', DATE '2022-06-26')"
)
