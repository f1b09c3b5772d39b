select
    snapshot_date, video_id, generated_video_id, owner_user_id, brand_id, traffic_source_type, views, fetched_at,
    coalesce(category, 'other') as source_category
from traffic_sources
left join (
    values
        (['SHORTS', 'NOTIFICATION', 'YT_OTHER_PAGE', 'RELATED_VIDEO'], 'feed_algorithm'),
        (['YT_SEARCH'], 'organic_search'),
        (['EXT_URL'], 'organic_external'),
        (['YT_CHANNEL'], 'organic_channel'),
        (['SUBSCRIBER'], 'subscriber')
) as categories (types, category) on list_contains(types, traffic_source_type)
