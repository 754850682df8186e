"""Declared schemas of the raw inputs and of the stored models.

Reading with a declared schema skips inference, fixes every type up front and
lets the Parquet reader prune to the columns a job uses. Schemas are written as
DDL text and parsed on first use (parsing needs a running session).
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import types as T


@lru_cache(maxsize=None)
def parse_schema(ddl: str) -> T.StructType:
    """The ``StructType`` of a DDL column list."""
    return T.StructType.fromDDL(ddl)


RAW_SCHEMAS: dict[str, str] = {
    "web_events": (
        "url string, referrer string, user_id bigint, device_id bigint, host string, event_time string"
    ),
    "devices": (
        "device_id bigint, browser_type string, browser_version_major int, browser_version_minor int, "
        "browser_version_patch int, device_type string, os_type string, os_version_major int"
    ),
    "device_registrations": (
        "device_id bigint, registered_on date, browser_type string, browser_version_major int, "
        "browser_version_minor int, browser_version_patch int, os_type string, os_version_major int"
    ),
    "hit_deliveries": (
        "hit_id bigint, user_id bigint, host string, hit_time timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "actor_films": (
        "actor string, actorid string, film string, year int, votes int, rating float, filmid string"
    ),
    "games": (
        "game_date_est date, game_id bigint, game_status_text string, home_team_id bigint, "
        "visitor_team_id bigint, season int, pts_home int, pts_away int, home_team_wins int"
    ),
    "game_details": (
        "game_id bigint, team_id bigint, team_abbreviation string, team_city string, player_id bigint, "
        "player_name string, nickname string, start_position string, comment string, min string, "
        "fgm int, fga int, fg_pct double, fg3m int, fg3a int, fg3_pct double, ftm int, fta int, "
        "ft_pct double, oreb int, dreb int, reb int, ast int, stl int, blk int, TO int, pf int, "
        "pts int, plus_minus int"
    ),
    "matches": (
        "match_id string, mapid string, is_team_game boolean, playlist_id string, game_variant_id string, "
        "is_match_over boolean, completion_date timestamp_ntz, match_duration string, game_mode string, "
        "map_variant_id string"
    ),
    "match_details": (
        "match_id string, player_gamertag string, spartan_rank int, player_total_kills int, "
        "player_total_headshots int, player_total_weapon_damage double, player_total_shots_landed int, "
        "player_total_melee_kills int, player_total_assists int, player_total_deaths int, "
        "player_rank_on_team int, team_id int, did_win int, player_finished boolean"
    ),
    "medals_matches_players": (
        "match_id string, player_gamertag string, medal_id bigint, count int"
    ),
    "medals": (
        "medal_id bigint, sprite_uri string, sprite_left int, sprite_top int, classification string, "
        "description string, name string, difficulty int"
    ),
    "maps": ("mapid string, name string, description string"),
}

FILM_STRUCT = "struct<film:string,votes:int,rating:float,filmid:string>"

ACTORS = (
    f"actor string, actorid string, films array<{FILM_STRUCT}>, quality_class string, "
    "is_active boolean, current_year int"
)
ACTORS_HISTORY = (
    "actorid string, quality_class string, is_active boolean, start_year int, end_year int, current_year int"
)
USER_DEVICES_CUMULATED = (
    "user_id bigint, device_id bigint, browser_type string, curr_date date, "
    "device_activity_datelist array<date>"
)
HOSTS_CUMULATED = (
    "host string, month_start date, metric_name string, host_activity_datelist array<bigint>"
)
HOSTS_RESTATED = f"{HOSTS_CUMULATED}, updated_on date"
DEVICE_HISTORY = (
    "device_id bigint, browser_type string, browser_version_major int, browser_version_minor int, "
    "browser_version_patch int, os_type string, os_version_major int, start_date date, end_date date, curr_date date"
)
WEB_EVENTS_CLEAN = (
    "user_id bigint, device_id bigint, host string, url string, referrer string, "
    "event_ts timestamp_ntz, event_date date"
)

QUALITY_CLASSES = ("star", "good", "average", "bad")
