"""Signatures of software, data and content licenses.

One signature a line: strength, label, regular expression. The first that matches at a place wins,
so longer forms stand before shorter ones. In an expression a space stands for any short stretch
without ASCII letters or digits, so that punctuation, comment signs and line ends do not matter, and
matching ignores case. Every expression starts with a plain word, by which it is looked up.

Strengths: 4 a machine-readable tag, 3 an exact version, address or license text, 2 a license name,
1 a general notice about rights.
"""

SIGNATURES = r"""
3 mit-0 mit no attribution
2 mit mit x11 licen[cs]e
2 mit mit expat licen[cs]e
2 mit mit style licen[cs]e
2 mit mit licen[cs]ed?
2 mit mit open source licen[cs]e
2 mit massachusetts institute of technology licen[cs]e
3 mit permission is hereby granted free of charge to any person obtaining a copy
2 mit expat licen[cs]e
2 x11 x11 licen[cs]e
3 isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
3 isc permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided
2 isc isc licen[cs]e
2 isc internet systems consortium licen[cs]e
3 0bsd zero clause bsd
3 0bsd bsd zero clause
3 0bsd 0bsd
3 bsd-4-clause advertising materials mentioning features or use of this software
3 bsd-4-clause original bsd licen[cs]e
3 bsd-4-clause four clause bsd
3 bsd-3-clause neither the names? of .{1,80}? nor the names of its contributors may be used to endorse
3 bsd-3-clause new bsd licen[cs]e
3 bsd-3-clause modified bsd licen[cs]e
3 bsd-3-clause revised bsd licen[cs]e
3 bsd-3-clause three clause bsd
3 bsd-2-clause simplified bsd licen[cs]e
3 bsd-2-clause freebsd licen[cs]e
3 bsd-2-clause two clause bsd
3 bsd-4-clause bsd 4 clause
3 bsd-3-clause bsd 3 clause
3 bsd-2-clause bsd 2 clause
2 bsd redistribution and use in source and binary forms with or without modification are permitted
2 bsd bsd style licen[cs]e
2 bsd bsd licen[cs]ed?
2 bsd berkeley software distribution licen[cs]e
3 apache-2.0 apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
3 apache-1.1 apache (?:software )?licen[cs]e (?:version |v ?)?1 1
3 apache-1.0 apache (?:software )?licen[cs]e (?:version |v ?)?1(?: 0)?
3 apache-2.0 apache org licenses license 2 0
3 apache-2.0 apache 2(?: 0)? licen[cs]ed?
3 apache-2.0 apache v2
3 apache-2.0 asl 2 0
3 apache-2.0 asl2 0
2 apache apache (?:software )?licen[cs]ed?
2 apache apache style licen[cs]e
3 agpl-3.0 gnu affero general public licen[cs]e (?:version |v ?)?3
3 agpl-1.0 affero general public licen[cs]e (?:version |v ?)?1
3 agpl-3.0 affero general public licen[cs]e (?:version |v ?)?3
3 agpl-3.0 agpl ?v?3(?: 0)?
3 agpl-3.0 gnu agpl v?3
2 agpl gnu affero general public licen[cs]e
2 agpl affero general public licen[cs]e
2 agpl gnu org licenses agpl
2 agpl gnu agpl
2 agpl agpl
3 lgpl-3.0 gnu lesser general public licen[cs]e (?:version |v ?)?3
3 lgpl-2.1 gnu lesser general public licen[cs]e (?:version |v ?)?2 1
3 lgpl-2.0 gnu library general public licen[cs]e (?:version |v ?)?2
3 lgpl-3.0 lesser general public licen[cs]e (?:version |v ?)?3
3 lgpl-2.1 lesser general public licen[cs]e (?:version |v ?)?2 1
3 lgpl-2.0 library general public licen[cs]e (?:version |v ?)?2
3 lgpl-2.1 lgpl ?v?2 1
3 lgpl-2.0 lgpl ?v?2(?: 0)?
3 lgpl-3.0 lgpl ?v?3(?: 0)?
3 lgpl-2.1 gnu lgpl v?2 1
3 lgpl-3.0 gnu lgpl v?3
2 lgpl gnu lesser general public licen[cs]e
2 lgpl gnu library general public licen[cs]e
2 lgpl lesser general public licen[cs]e
2 lgpl library general public licen[cs]e
2 lgpl gnu org licenses lgpl
2 lgpl gnu lgpl
2 lgpl lgpl
3 gfdl-1.3 gnu free documentation licen[cs]e (?:version |v ?)?1 3
3 gfdl-1.2 gnu free documentation licen[cs]e (?:version |v ?)?1 2
3 gfdl-1.1 gnu free documentation licen[cs]e (?:version |v ?)?1 1
2 gfdl gnu free documentation licen[cs]e
2 gfdl free documentation licen[cs]e
2 gfdl gnu org licenses fdl
2 gfdl gfdl
3 gpl-3.0 gnu general public licen[cs]e as published by the free software foundation (?:either )?version 3
3 gpl-2.0 gnu general public licen[cs]e as published by the free software foundation (?:either )?version 2
3 gpl-3.0 gnu general public licen[cs]e (?:version |v ?)?3
3 gpl-2.0 gnu general public licen[cs]e (?:version |v ?)?2
3 gpl-1.0 gnu general public licen[cs]e (?:version |v ?)?1
3 gpl-3.0 general public licen[cs]e (?:version |v ?)?3
3 gpl-2.0 general public licen[cs]e (?:version |v ?)?2
3 gpl-1.0 general public licen[cs]e (?:version |v ?)?1
3 gpl-3.0 gpl ?v?3(?: 0)?
3 gpl-2.0 gpl ?v?2(?: 0)?
3 gpl-1.0 gpl ?v?1(?: 0)?
3 gpl-3.0 gnu gpl v?3
3 gpl-2.0 gnu gpl v?2
2 gpl gnu general public licen[cs]e
2 gpl general public licen[cs]e
2 gpl gnu org licenses gpl
2 gpl gnu org copyleft gpl
2 gpl gnu gpl
2 gpl gnu public licen[cs]e
2 gpl gpl licen[cs]ed?
2 gpl gpl
3 mpl-2.0 mozilla public licen[cs]e (?:version |v ?)?2
3 mpl-1.1 mozilla public licen[cs]e (?:version |v ?)?1 1
3 mpl-1.0 mozilla public licen[cs]e (?:version |v ?)?1(?: 0)?
3 mpl-2.0 mozilla org mpl 2 0
3 mpl-2.0 mpl ?v?2(?: 0)?
3 mpl-1.1 mpl ?v?1 1
2 mpl mozilla public licen[cs]e
2 mpl mozilla org mpl
2 npl netscape public licen[cs]e
3 epl-2.0 eclipse public licen[cs]e (?:version |v ?)?2
3 epl-1.0 eclipse public licen[cs]e (?:version |v ?)?1
3 epl-2.0 epl ?v?2 0
3 epl-1.0 epl ?v?1 0
2 epl eclipse public licen[cs]e
2 edl eclipse distribution licen[cs]e
3 cpl-1.0 common public licen[cs]e (?:version |v ?)?1
2 cpl common public licen[cs]e
2 ipl ibm public licen[cs]e
3 cddl-1.1 common development and distribution licen[cs]e (?:version |v ?)?1 1
3 cddl-1.0 common development and distribution licen[cs]e (?:version |v ?)?1
2 cddl common development and distribution licen[cs]e
2 cddl cddl
2 cpal common public attribution licen[cs]e
3 eupl-1.2 european union public licen[cs]e (?:version |v ?)?1 2
3 eupl-1.1 european union public licen[cs]e (?:version |v ?)?1 1
3 eupl-1.2 eupl ?v?1 2
2 eupl european union public licen[cs]e
2 eupl eupl
2 cecill cecill (?:[abc] )?licen[cs]e
2 cecill cecill (?:[abc]|v?2(?: [01])?)
2 cecill licence cecill
3 artistic-2.0 artistic licen[cs]e (?:version |v ?)?2
3 artistic-1.0 artistic licen[cs]e (?:version |v ?)?1
2 artistic artistic licen[cs]e
2 artistic terms as perl itself
3 bsl-1.0 boost software licen[cs]e (?:version |v ?)?1
2 bsl-1.0 boost software licen[cs]e
2 bsl-1.0 boost org license
3 zlib express or implied warranty in no event will the authors be held liable
2 zlib zlib libpng licen[cs]e
2 zlib zlib licen[cs]e
2 libpng libpng licen[cs]e
3 unlicense free and unencumbered software released into the public domain
2 unlicense unlicense org
2 unlicense unlicense
3 wtfpl what the fuck you want to public licen[cs]e
2 wtfpl wtfpl
3 beerware beer ?ware licen[cs]e
3 cc0-1.0 creative commons (?:zero|cc0)
3 cc0-1.0 creativecommons org publicdomain zero
3 cc0-1.0 cc0
3 cc-pdm-1.0 creativecommons org publicdomain mark
3 cc-by-nc-nd creativecommons org licenses by nc nd
3 cc-by-nc-sa creativecommons org licenses by nc sa
3 cc-by-nc creativecommons org licenses by nc
3 cc-by-nd creativecommons org licenses by nd
3 cc-by-sa creativecommons org licenses by sa
3 cc-by creativecommons org licenses by
3 cc-by-nc-nd creative commons attribution non ?commercial no ?deriv(?:ative)?s
3 cc-by-nc-sa creative commons attribution non ?commercial share ?alike
3 cc-by-nc creative commons attribution non ?commercial
3 cc-by-nd creative commons attribution no ?deriv(?:ative)?s
3 cc-by-sa creative commons attribution share ?alike
3 cc-by creative commons attribution
3 cc-by-nc-nd cc by nc nd
3 cc-by-nc-sa cc by nc sa
3 cc-by-nc cc by nc
3 cc-by-nd cc by nd
3 cc-by-sa cc by sa
3 cc-by cc by (?:[1-4] [05]|licen[cs]e)
2 creative-commons creative commons licen[cs]e
2 creative-commons creative commons
3 odbl-1.0 open (?:data commons open )?database licen[cs]e
3 odbl-1.0 odbl
3 odc-by-1.0 open data commons attribution licen[cs]e
3 pddl-1.0 open data commons public domain dedication
2 ogl open government licen[cs]e
2 etalab licence ouverte
2 dl-de datenlizenz deutschland
3 ofl-1.1 sil open font licen[cs]e
3 ofl-1.1 open font licen[cs]e
2 ofl-1.1 scripts sil org ofl
3 psf-2.0 python software foundation licen[cs]e
2 psf-2.0 psf licen[cs]e
3 php-3.01 php licen[cs]e (?:version |v ?)?3 01
2 php php licen[cs]e
2 ruby ruby s? ?licen[cs]e
2 openssl openssl licen[cs]e
3 openssl includes software developed by the openssl project
3 openssl includes cryptographic software written by eric young
2 postgresql postgresql licen[cs]e
2 ncsa university of illinois ncsa open source licen[cs]e
2 ncsa ncsa open source licen[cs]e
2 w3c w3c software (?:and document )?(?:notice and )?licen[cs]e
2 ms-pl microsoft public licen[cs]e
2 ms-rl microsoft reciprocal licen[cs]e
2 ms-pl ms pl
3 osl-3.0 open software licen[cs]e (?:version |v ?)?3
2 osl open software licen[cs]e
3 afl-3.0 academic free licen[cs]e (?:version |v ?)?3
2 afl academic free licen[cs]e
2 ecl-2.0 educational community licen[cs]e
3 sspl-1.0 server side public licen[cs]e
3 busl-1.1 business source licen[cs]e
3 elastic-2.0 elastic licen[cs]e
2 commons-clause commons clause
2 polyform polyform (?:noncommercial|small business|shield|strict|free trial|perimeter) licen[cs]e
2 confluent confluent community licen[cs]e
2 qpl qpl
2 sleepycat sleepycat licen[cs]e
2 tcl tcl tk licen[cs]e
2 vim vim licen[cs]e
2 unicode unicode licen[cs]e
2 icu icu licen[cs]e
3 json software shall be used for good not evil
2 ijg independent jpeg group
2 ftl freetype (?:project )?licen[cs]e
2 imagemagick imagemagick licen[cs]e
2 upl-1.0 universal permissive licen[cs]e
2 mulanpsl mulan (?:permissive software licen[cs]e|psl)
2 blueoak blue oak model licen[cs]e
2 cern-ohl cern open hardware licen[cs]e
2 lppl latex project public licen[cs]e
2 lppl lppl
2 apsl apple public source licen[cs]e
2 zpl zope public licen[cs]e
2 spl sun public licen[cs]e
2 rpl reciprocal public licen[cs]e
2 hpnd historical permission notice and disclaimer
2 nasa nasa open source agreement
2 intel intel open source licen[cs]e
2 openrail creativeml open ?rail
2 openrail openrail
2 llama llama [23]?(?: [0-9] )?community licen[cs]e
2 gemma gemma terms of use
2 eula end user licen[cs]e agreement
1 public-domain released (?:in|to) the public domain
1 public-domain public domain dedication
1 proprietary rights reserved
1 proprietary proprietary and confidential
1 copyleft copyleft
1 unknown licen[cs]ed under the terms of
1 unknown licen[cs]ed under
1 unknown licen[cs]e agreement
1 unknown licen[cs]e terms
1 unknown distributed under the terms of
1 unknown released under the
1 unknown see (?:the )?(?:accompanying )?licen[cs]e
1 unknown see (?:the )?copying
1 unknown subject to the terms of the
"""
